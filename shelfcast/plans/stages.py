"""Stored pipeline stages.

Each stage is written once per input folder under the run folder (see
``sources.workspace``) and read back by every later job, the way a nightly
pipeline hands tables from one job to the next. A stage is written only when
it is not stored yet; ``refresh=True`` rebuilds it.

    extracts -> clean tables -> daily table -> weekly panel -> weekly risk
                                            -> SKU supply risk
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import clean, forecast, joins, risk, weekly
from shelfcast.sources import extracts
from shelfcast.sources.workspace import read_or_build, store, table_path


def raw(spark: SparkSession, src: str, name: str) -> DataFrame:
    """A raw extract with declared types, spread over the cluster's cores for cleaning."""
    return extracts.spread(extracts.read_extract(spark, src, name))


def clean_sales(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    return read_or_build(spark, table_path(spark, src, "clean/sales_daily"),
                         lambda: clean.clean_sales_daily(raw(spark, src, "sales_daily")),
                         refresh)


def clean_snapshots(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    return read_or_build(
        spark, table_path(spark, src, "clean/inventory_snapshots"),
        lambda: clean.clean_inventory_snapshots(raw(spark, src, "inventory_snapshots")), refresh)


def clean_master(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    return read_or_build(spark, table_path(spark, src, "clean/sku_master"),
                         lambda: clean.clean_sku_master(raw(spark, src, "sku_master")), refresh)


def clean_calendar(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    return read_or_build(spark, table_path(spark, src, "clean/calendar"),
                         lambda: clean.clean_calendar(raw(spark, src, "calendar")), refresh)


def daily_table(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    """The stored daily table, with ``sku_row`` (place in the SKU's daily order)."""

    def build():
        return joins.build_daily_table(clean_sales(spark, src), clean_master(spark, src),
                                       clean_calendar(spark, src), clean_snapshots(spark, src))

    return read_or_build(spark, table_path(spark, src, "daily_table"), build, refresh)


def weekly_panel(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    return read_or_build(spark, table_path(spark, src, "weekly_panel"),
                         lambda: weekly.build_weekly_panel(daily_table(spark, src)), refresh)


def panel_with_forecast(spark: SparkSession, src: str) -> DataFrame:
    """Panel rows with the seasonal-naive fallback as the weekly forecast."""
    panel = weekly_panel(spark, src)
    f = forecast.seasonal_naive_fallback(panel).select("sku_id", "week_start",
                                                      "forecast_weekly_demand")
    return panel.join(f, ["sku_id", "week_start"])


def weekly_risk(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    """The composite risk table for every past SKU-week, computed once for all reports."""
    return read_or_build(spark, table_path(spark, src, "weekly_risk"),
                         lambda: risk.score_weekly_risk(panel_with_forecast(spark, src)),
                         refresh)


def sku_risk(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    return read_or_build(spark, table_path(spark, src, "sku_risk"),
                         lambda: risk.sku_supply_risk(daily_table(spark, src)), refresh)


def decision_grid(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    return read_or_build(spark, table_path(spark, src, "decision_grid"),
                         lambda: risk.decision_grid(sku_risk(spark, src)), refresh)


def forecast_log(spark: SparkSession, src: str) -> DataFrame:
    """Logged forecasts, identical rows once, ``week_start`` read as a date."""
    log = extracts.read_input(spark, src, "forecast_log").distinct()
    return log.withColumn("week_start_date", F.to_date(F.col("week_start")))


def save(spark: SparkSession, src: str, name: str, df: DataFrame, partition_by=None,
         refresh: bool = False) -> DataFrame:
    """Write a job's result table under the run folder (once) and return it read back.

    The run folder is keyed by the inputs and the code, so a table already
    stored there holds the same rows; it is rewritten only on ``refresh``.
    """
    return store(spark, df, table_path(spark, src, name), refresh=refresh,
                 partition_by=partition_by)


def sku_codes(spark: SparkSession, src: str, refresh: bool = False) -> DataFrame:
    """The SKU code table stored beside the models."""
    return read_or_build(spark, table_path(spark, src, "models/sku_codes"),
                         lambda: weekly.encode_sku(weekly_panel(spark, src)), refresh)
