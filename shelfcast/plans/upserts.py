"""Key-based merges of nightly loads into persistent tables.

Both tables are partitioned by calendar month of the business date, and a
merge rewrites only the months a load touches (dynamic partition overwrite),
so a nightly merge costs the size of those months, not of the table.

* Daily demand per (SKU, day). The stored rows are per-load contributions
  keyed (sku_id, date, load_day), load_day being the calendar day of
  ``loaded_at``; the demand table sums them per (sku_id, date). Merging a
  load replaces that load's own contributions in the touched months, so
  merging the same load twice changes nothing, and a merge cut off half way
  is repaired by running it again. A re-sent row is an exact copy,
  ``loaded_at`` included, so it falls in the same load and counts once after
  the load is de-duplicated. Merged loads are recorded with their number of
  rows and latest row: a rerun skips them, until more rows of that day arrive.
* Stock counts per (SKU, day): a later-loaded recount replaces the earlier
  figure; applying the same rows again changes nothing.

The new contents of the touched months are first written to a staging
folder of this run, then moved in; reading and overwriting the same
partitions in one job is never done.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import clean
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.plans import stages
from shelfcast.sources.workspace import exists, is_stored, lasting_path

CONTRIB_SCHEMA = ("sku_id string, date date, load_day date, units_sold double, revenue double, "
                  "rows long, last_loaded_at timestamp, month string")


def _month(c):
    return F.date_format(c, "yyyy-MM")


def _replace_months(spark: SparkSession, base: str, new_rows: DataFrame) -> None:
    """Stage ``new_rows`` (all rows of the months they cover), then overwrite those months."""
    staging = f"{base}/_staging/{uuid.uuid4().hex}"
    new_rows.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month")
     .parquet(base + "/table"))
    _remove_own_folder(spark, staging)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _has_table(spark: SparkSession, base: str) -> bool:
    """Partitions are moved into the table folder only when a merge commits."""
    return exists(spark, base + "/table")


def _stored_months(spark: SparkSession, base: str, months: list[str]) -> DataFrame | None:
    if not _has_table(spark, base):
        return None
    return spark.read.parquet(base + "/table").where(F.col("month").isin(months))


def _grown_loads(spark: SparkSession, rows: DataFrame, ledger: str) -> DataFrame:
    """Size and latest row of each load that is new or has more rows than when it was merged."""
    loads = rows.groupBy("load_day").agg(F.count(F.lit(1)).alias("rows"),
                                         F.max("loaded_at").alias("last_loaded_at"))
    if not is_stored(spark, ledger):
        return loads
    merged = spark.read.parquet(ledger).groupBy("load_day").agg(
        F.max("rows").alias("_rows"), F.max("last_loaded_at").alias("_last"))
    grown = F.col("_rows").isNull() | (F.col("rows") > F.col("_rows")) | (F.col("last_loaded_at") > F.col("_last"))
    return loads.join(merged, "load_day", "left").where(grown).select(loads.columns)


def merge_sales_loads(spark: SparkSession, rows: DataFrame, base: str) -> DataFrame:
    """Merge new and grown loads of cleaned sales rows into the demand table.

    ``rows`` holds all rows of each of its loads so far. Rows without a load
    time are one load.
    """
    ledger = base + "/_load_sizes"
    day = F.coalesce(F.to_date("loaded_at"), F.lit("1970-01-01").cast("date"))
    rows = rows.withColumn("load_day", day)
    grown = _grown_loads(spark, rows, ledger).persist(StorageLevel.MEMORY_AND_DISK)
    rows = rows.join(broadcast_if_small(grown.select("load_day")), "load_day", "left_semi")
    fresh = (rows.distinct()
             .groupBy("sku_id", "date", "load_day")
             .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
                  F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at"))
             .withColumn("month", _month(F.col("date")))
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        loads = [r[0] for r in fresh.select("load_day").distinct().collect()]
        if loads:
            months = [r[0] for r in fresh.select("month").distinct().collect()]
            kept = _stored_months(spark, base, months)
            new_rows = fresh if kept is None else \
                kept.where(~F.col("load_day").isin(loads)).unionByName(fresh)
            _replace_months(spark, base, new_rows.select(*[c.split()[0] for c in
                                                          CONTRIB_SCHEMA.split(", ")]))
            grown.write.mode("append").parquet(ledger)
    finally:
        fresh.unpersist()
        grown.unpersist()
    return demand_table(spark, base)


def demand_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per (sku_id, date): the contributions of every merged load added up."""
    if not _has_table(spark, base):
        c = spark.createDataFrame([], CONTRIB_SCHEMA)
    else:
        c = spark.read.parquet(base + "/table")
    return c.groupBy("sku_id", "date").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
        F.sum("rows").cast("long").alias("rows"), F.max("last_loaded_at").alias("last_loaded_at"))


def daily_demand_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units and revenue per SKU, kept current from the nightly loads of sales."""
    out = merge_sales_loads(spark, stages.clean_sales(spark, source_dir),
                            lasting_path(spark, source_dir, "upsert/daily_demand"))
    return out.select("sku_id", "date", "units_sold", "revenue", "rows", "last_loaded_at")


SNAPSHOT_COLUMNS = ["date", "sku_id", "on_hand_units", "on_order_units", "lead_time_days",
                    "reorder_point", "safety_level", "loaded_at"]


def merge_snapshots(spark: SparkSession, incoming: DataFrame, base: str) -> DataFrame:
    """Upsert typed stock counts by (SKU, day); the latest load wins."""
    incoming = incoming.select(*SNAPSHOT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in incoming.select(_month(F.col("date"))).distinct().collect()]
        if months:
            kept = _stored_months(spark, base, months)
            both = incoming if kept is None else \
                kept.select(*SNAPSHOT_COLUMNS).unionByName(incoming)
            picked = clean.pick_snapshot(both, keep="latest")
            _replace_months(spark, base, picked.withColumn("month", _month(F.col("date"))))
    finally:
        incoming.unpersist()
    if not _has_table(spark, base):
        return spark.createDataFrame([], incoming.schema)
    return spark.read.parquet(base + "/table").select(*SNAPSHOT_COLUMNS)


def apply_snapshot_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    incoming = clean.typed_snapshots(stages.raw(spark, source_dir, "inventory_snapshots"))
    out = merge_snapshots(spark, incoming, lasting_path(spark, source_dir, "upsert/snapshots"))
    return out.select("sku_id", "date", "on_hand_units", "on_order_units", "lead_time_days",
                      "reorder_point", "safety_level", "loaded_at")
