"""Jobs of the daily and weekly pipeline: cleaning, joins, panel, seasonal forecasts.

Every job takes ``(spark, source_dir)`` — the folder holding the extracts —
and returns its result as a DataFrame; jobs that publish a table write it
under the run folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import clean, forecast, joins, weekly
from shelfcast.plans import stages
from shelfcast.sources import extracts
from shelfcast.sources.workspace import is_stored, table_path, write_table


def load_extracts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and missing required columns per extract; fails naming all absent inputs."""
    extracts.load_extracts(spark, source_dir)
    return extracts.extract_report(spark, source_dir)


def clean_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the sales extract and stores it with a row-count report from the same pass."""
    path = table_path(spark, source_dir, "clean/sales_daily")
    report_path = table_path(spark, source_dir, "reports/sales_clean_report")
    if is_stored(spark, path) and is_stored(spark, report_path):
        return spark.read.parquet(path)
    raw = stages.raw(spark, source_dir, "sales_daily")
    cleaned, obs = clean.clean_sales_observed(raw)
    write_table(cleaned, path)
    stored = spark.read.parquet(path)
    m = obs.get
    kept = stored.count()
    report = spark.createDataFrame(
        [(m["rows_read"], kept, m["dropped_bad_key"], m["dropped_bad_date"],
          m["rows_read"] - m["dropped_bad_key"] - m["dropped_bad_date"] - kept)],
        "rows_read long, rows_kept long, dropped_bad_key long, dropped_bad_date long, "
        "dropped_repeats long")
    stages.save(spark, source_dir, "reports/sales_clean_report", report)
    return stored


def sales_clean_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept, and dropped for a bad key, a bad date or as repeats, in one row.

    Written by the sales cleaning job from the same pass; run that job first
    when no report is stored yet.
    """
    path = table_path(spark, source_dir, "reports/sales_clean_report")
    if not is_stored(spark, path):
        clean_sales_daily(spark, source_dir)
    return spark.read.parquet(path)


def clean_inventory_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed stock count per SKU and day (first sent wins), stored for the as-of join."""
    return stages.clean_snapshots(spark, source_dir)


def clean_sku_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned product row per SKU, stored."""
    return stages.clean_master(spark, source_dir)


def clean_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned calendar row per date, stored."""
    return stages.clean_calendar(spark, source_dir)


def sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales rows dropped by cleaning, written to a quarantine table."""
    rej = clean.sales_rejects(stages.raw(spark, source_dir, "sales_daily"))
    return stages.save(spark, source_dir, "quarantine/sales_rejects", rej)


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable and unreadable dates per date column of the raw extracts."""
    tables = {n: stages.raw(spark, source_dir, n) for n in extracts.EXTRACTS}
    return clean.date_parse_audit(tables)


def dataset_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, date range and distinct days, weeks and SKUs of the cleaned sales."""
    s = stages.clean_sales(spark, source_dir)
    return s.agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(len(s.columns)).alias("column_count"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.count_distinct("date").alias("distinct_days"),
        F.count_distinct(F.trunc("date", "week")).alias("distinct_weeks"),
        F.count_distinct("sku_id").alias("distinct_skus"))


def join_inventory_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned sale with its SKU's last stock count on or before the sale date."""
    return joins.join_inventory_asof(stages.clean_sales(spark, source_dir),
                                     stages.clean_snapshots(spark, source_dir))


def join_inventory_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned sale with stock only from a count taken on the sale date."""
    return joins.join_inventory_exact(stages.clean_sales(spark, source_dir),
                                      stages.clean_snapshots(spark, source_dir))


def build_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans all four extracts, builds and stores the daily table."""
    for build in (stages.clean_sales, stages.clean_snapshots, stages.clean_master,
                  stages.clean_calendar):
        build(spark, source_dir)
    return stages.daily_table(spark, source_dir).select(*joins.DAILY_COLUMNS)


def build_weekly_panel(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """The stored weekly panel (reused unless rebuilt with ``refresh``)."""
    return stages.weekly_panel(spark, source_dir, refresh=refresh).select(*weekly.PANEL_COLUMNS)


def weekly_lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-counted weekly lags and guarded rolling statistics per SKU."""
    return weekly.weekly_lag_features(stages.weekly_panel(spark, source_dir)) \
        .select(*weekly.LAG_FEATURE_COLUMNS)


def weekly_calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts and the cyclical week of each SKU-week."""
    return weekly.weekly_calendar_features(stages.weekly_panel(spark, source_dir)) \
        .select(*weekly.CALENDAR_FEATURE_COLUMNS)


def encode_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored 0-based SKU code table (text order of sku_id)."""
    return stages.sku_codes(spark, source_dir)


def build_weekly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered 26-column model feature matrix per SKU-week."""
    panel = stages.weekly_panel(spark, source_dir)
    return weekly.build_weekly_features(panel, stages.sku_codes(spark, source_dir))


def seasonal_naive_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand 52 panel rows earlier, floored at 0."""
    return forecast.seasonal_naive_rows(stages.weekly_panel(spark, source_dir))


def seasonal_naive_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand exactly 364 days earlier, where that week exists."""
    return forecast.seasonal_naive_by_date(stages.weekly_panel(spark, source_dir))


def seasonal_naive_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last year's same week, else the week's own demand: the batch risk forecast."""
    return forecast.seasonal_naive_fallback(stages.weekly_panel(spark, source_dir))


def seasonal_naive_future(spark: SparkSession, source_dir: str, horizon: int = 6) -> DataFrame:
    """Seasonal naive for the weeks after each SKU's history."""
    return forecast.seasonal_naive_future(stages.weekly_panel(spark, source_dir), horizon)


def baseline_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """WAPE and coverage of the row-based seasonal naive over all history."""
    return forecast.baseline_evaluation(
        forecast.seasonal_naive_rows(stages.weekly_panel(spark, source_dir)))


def rolling_origin_folds(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over the distinct weeks of all SKUs."""
    return forecast.rolling_origin_folds(stages.weekly_panel(spark, source_dir), k)


def backtest_seasonal_naive(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Seasonal naive per fold and pooled, looking only into training weeks."""
    panel = stages.weekly_panel(spark, source_dir)
    folds = forecast.rolling_origin_folds(panel, k)
    return forecast.backtest_seasonal_naive(panel, folds)
