"""Jobs over uploaded stock positions (what-if screening and scenarios)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import whatif
from shelfcast.sources import extracts


def _positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.read_input(spark, source_dir, "whatif_positions")


def whatif_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    return whatif.whatif_screening(_positions(spark, source_dir))


def spread_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return whatif.spread_forecast(_positions(spark, source_dir))


def whatif_scenario_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    scenarios = extracts.read_input(spark, source_dir, "whatif_scenarios")
    return whatif.whatif_scenario_risk(_positions(spark, source_dir), scenarios)


def financial_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return whatif.financial_exposure(_positions(spark, source_dir))


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return whatif.portfolio_kpis(_positions(spark, source_dir))


def filter_risk_band(spark: SparkSession, source_dir: str, band: str = "ALL") -> DataFrame:
    return whatif.filter_risk_band(whatif_screening(spark, source_dir), band)


def filter_by_dimensions(spark: SparkSession, source_dir: str, category: str = "ALL",
                         sku_id: str = "ALL", risk_level: str = "ALL") -> DataFrame:
    return whatif.filter_by_dimensions(whatif_screening(spark, source_dir), category, sku_id,
                                       risk_level)


def facet_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return whatif.facet_values(whatif_screening(spark, source_dir))
