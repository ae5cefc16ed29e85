"""Key reconciliation and series checks between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import count_if, round_half_even as r2


def reconcile_values(left: DataFrame, right: DataFrame, sides, count_name: str,
                     samples: int = 20) -> DataFrame:
    """Values on both sides or only one: a count and the first ``samples`` per side.

    One full outer join of the two distinct key sets; the per-side samples are
    a group-limited window, so only ``samples`` rows per side are kept.
    """
    a = left.toDF("v").distinct().withColumn("_l", F.lit(True))
    b = right.toDF("v").distinct().withColumn("_r", F.lit(True))
    j = a.join(b, "v", "full").where(F.col("v").isNotNull())
    side = (F.when(F.col("_l") & F.col("_r"), sides[0])
            .when(F.col("_l"), sides[1]).otherwise(sides[2]))
    j = j.withColumn("side", side)
    counts = j.groupBy("side").agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy("side").orderBy("v")
    top = j.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= samples) \
        .groupBy("side").agg(F.sort_array(F.collect_list("v")).alias("samples"))
    spark = left.sparkSession
    labels = spark.createDataFrame([(s, i) for i, s in enumerate(sides)], "side string, _o int")
    vtype = a.schema["v"].dataType.simpleString()
    return (F.broadcast(labels).join(counts, "side", "left").join(top, "side", "left")
            .orderBy("_o")
            .select("side", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
                    F.coalesce(F.col("samples"), F.array().cast(f"array<{vtype}>"))
                    .alias("samples")))


def key_coverage(panel: DataFrame, snapshots: DataFrame) -> DataFrame:
    keys = panel.select("sku_id", "week_start").distinct()
    snap = snapshots.select("sku_id", F.col("date").alias("week_start")).distinct() \
        .withColumn("_m", F.lit(True))
    j = keys.join(snap, ["sku_id", "week_start"], "left")
    out = j.agg(F.count(F.lit(1)).alias("panel_keys"),
                count_if(F.col("_m").isNotNull()).alias("matched_keys"))
    return out.select("panel_keys", "matched_keys",
                      (F.col("panel_keys") - F.col("matched_keys")).alias("unmatched_keys"),
                      F.when(F.col("panel_keys") > 0,
                             r2(F.col("matched_keys") * 100.0 / F.col("panel_keys")))
                      .otherwise(F.lit(0.0)).alias("matched_pct"))


def history_coverage(panel: DataFrame, season: int = 52) -> DataFrame:
    per = panel.groupBy("sku_id").agg(F.count_distinct("week_start").alias("n"))
    return per.agg(F.count(F.lit(1)).alias("sku_count"), F.min("n").cast("long").alias("min_weeks"),
                   F.median("n").cast("double").alias("median_weeks"),
                   F.max("n").cast("long").alias("max_weeks"),
                   count_if(F.col("n") >= season).alias("skus_ok"),
                   count_if(F.col("n") < season).alias("skus_short"))


def validate_weekly_series(panel: DataFrame) -> DataFrame:
    y = F.col("weekly_units_sold")
    per = panel.groupBy("sku_id", "week_start").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("week_start").isNull()).alias("bad_d"),
        count_if(y.isNull() | F.isnan(y) | (y < 0)).alias("bad_y"))
    out = per.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                  F.coalesce(F.sum("bad_d"), F.lit(0)).cast("long").alias("bad_dates"),
                  F.coalesce(F.sum("bad_y"), F.lit(0)).cast("long").alias("bad_demand"),
                  F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("long")
                  .alias("repeated_rows"))
    return out.withColumn("passed", (F.col("bad_dates") == 0) & (F.col("bad_demand") == 0)
                          & (F.col("repeated_rows") == 0))
