"""Profiles of the extracts and the cleaned sales, and daily-level analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.expr import normalize_sku, parse_date
from shelfcast.operators import daily, profile, reconcile
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.plans import stages
from shelfcast.sources import extracts

SALES_MEASURES = ["units_sold", "unit_price", "revenue", "promotion"]


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.describe_numeric(stages.clean_sales(spark, source_dir), SALES_MEASURES)


def approx_describe_numeric(spark: SparkSession, source_dir: str,
                            accuracy: int = 100_000) -> DataFrame:
    return profile.describe_numeric(stages.clean_sales(spark, source_dir), SALES_MEASURES,
                                    approx_accuracy=accuracy)


def missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.missing_values(extracts.read_raw(spark, source_dir, "sales_daily"))


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.duplicate_rows({n: extracts.read_raw(spark, source_dir, n)
                                   for n in extracts.EXTRACTS})


def duplicate_keys(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    raw = extracts.read_raw(spark, source_dir, "inventory_snapshots")
    keys = raw.select(normalize_sku("sku_id").alias("sku_id"), parse_date("date").alias("date")) \
        .where(F.col("sku_id").isNotNull() & F.col("date").isNotNull())
    per = keys.groupBy("sku_id", "date").agg(F.count(F.lit(1)).alias("rows")) \
        .where(F.col("rows") >= 2)
    totals = per.agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("r")).first()
    top = per.orderBy(F.col("rows").desc(), "sku_id", "date").limit(k)
    return top.select("sku_id", "date", "rows",
                      F.lit(totals["n"]).cast("long").alias("repeated_keys"),
                      F.lit(totals["r"]).cast("long").alias("repeated_key_rows"))


def iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.iqr_outliers(stages.clean_sales(spark, source_dir),
                                ["units_sold", "unit_price", "revenue"])


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.value_counts(extracts.read_raw(spark, source_dir, "sku_master"),
                                ["category", "subcategory"])


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.correlation_matrix(stages.clean_sales(spark, source_dir), SALES_MEASURES)


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.key_coverage(stages.weekly_panel(spark, source_dir),
                                  stages.clean_snapshots(spark, source_dir))


def reconcile_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.reconcile_values(
        stages.clean_sales(spark, source_dir).select("sku_id"),
        stages.clean_master(spark, source_dir).select("sku_id"),
        ("both", "sales_only", "master_only"), "skus")


def reconcile_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.reconcile_values(
        stages.weekly_panel(spark, source_dir).select(F.col("week_start").alias("v")),
        stages.clean_snapshots(spark, source_dir).select(F.col("date").alias("v")),
        ("both", "weeks_only", "snapshots_only"), "dates")


def history_coverage(spark: SparkSession, source_dir: str, season: int = 52) -> DataFrame:
    return reconcile.history_coverage(stages.weekly_panel(spark, source_dir), season)


def validate_weekly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks the panel before forecasting; the forecasting jobs stop when it fails."""
    return reconcile.validate_weekly_series(stages.weekly_panel(spark, source_dir))


# ----------------------------------------------------------------- daily views

def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.clean_sales(spark, source_dir).groupBy("date") \
        .agg(F.sum("units_sold").alias("units_sold"))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.clean_sales(spark, source_dir) \
        .groupBy(F.date_format("date", "yyyy-MM").alias("month")) \
        .agg(F.sum("units_sold").alias("units_sold"))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.category_share(stages.clean_sales(spark, source_dir),
                                stages.clean_master(spark, source_dir))


def sku_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = stages.clean_sales(spark, source_dir)
    measures = [sales.select("sku_id", F.lit(c).alias("measure"), F.col(c).alias("value"))
                for c in ("units_sold", "unit_price")]
    medians = exact_quantiles(measures[0].unionByName(measures[1]), ["sku_id", "measure"], [0.5])

    def median(measure):
        return F.max(F.when(F.col("measure") == measure, F.col("q")[0]))

    return medians.groupBy("sku_id").agg(
        F.greatest(median("units_sold"), F.lit(1.0)).alias("median_units"),
        median("unit_price").alias("median_price"))


def date_spine_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.date_spine_fill(stages.clean_sales(spark, source_dir))


def forward_fill_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.forward_fill_stock(stages.daily_table(spark, source_dir))


def rolling_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.rolling_risk(stages.daily_table(spark, source_dir))


def daily_features_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_features_extended(stages.daily_table(spark, source_dir))


def correlation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.abs_correlation_with(
        stages.daily_table(spark, source_dir), "units_sold",
        ["unit_price", "list_price", "on_hand_units", "on_order_units", "is_weekend"])


def approx_demand_quantiles(spark: SparkSession, source_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate weekly-demand median and 90th percentile per SKU (mergeable sketches)."""
    panel = stages.weekly_panel(spark, source_dir)
    q = F.percentile_approx("weekly_units_sold", [0.5, 0.9], accuracy)
    return panel.groupBy("sku_id").agg(F.count(F.lit(1)).alias("weeks"), q.alias("_q")) \
        .select("sku_id", "weeks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_skus_per_week(spark: SparkSession, source_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct selling SKUs per week, exact row counts."""
    s = stages.clean_sales(spark, source_dir)
    return s.groupBy(F.trunc("date", "week").alias("week_start")).agg(
        F.approx_count_distinct("sku_id", rsd).alias("selling_skus"),
        F.count(F.lit(1)).alias("rows"))


