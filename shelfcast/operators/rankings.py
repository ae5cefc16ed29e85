"""Ranked lists and top-k reports.

Long lists (every SKU-week to reorder) are ranked with :func:`global_rank`,
which sorts across the cluster and numbers rows from per-partition offsets;
no single task ever holds the whole list. Short reports (top 10, 20, 30) use
``orderBy().limit(k)``, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import rank_of, round_half_even as r2
from shelfcast.sources.workspace import checkpoint_dir

REORDER_PRIORITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE")
MARKDOWN_PRIORITY_ORDER = ("HIGH", "MEDIUM", "LOW")
LEVEL_ORDER = ("HIGH", "MEDIUM", "LOW")


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Consecutive 1-based rank in ``order`` without a single-partition window.

    The sorted rows are checkpointed (to the shared checkpoint folder) so the
    per-partition counts and the numbering read the same sorted files; the
    offsets table has one row per partition and is broadcast.
    """
    checkpoint_dir(df.sparkSession)
    srt = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    counts = srt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = srt.withColumn("_part", part).join(F.broadcast(offs), "_part")
    rank = F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_part"), 33)) + 1
    return out.withColumn(rank_col, rank.cast("long")).drop("_mid", "_part", "_off")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1..k rank (a distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def reorder_list(risk: DataFrame) -> DataFrame:
    """SKU-weeks to reorder, by priority, score, quantity, then sku_id and week."""
    rows = risk.where((F.col("reorder_quantity") > 0) | (F.col("reorder_priority") != "NONE"))
    order = [rank_of(F.col("reorder_priority"), REORDER_PRIORITY_ORDER).asc(),
             F.col("risk_score").desc(), F.col("reorder_quantity").desc(),
             F.col("sku_id").asc(), F.col("week_start").asc()]
    ranked = global_rank(rows, order, "list_rank")
    return ranked.select("sku_id", "week_start", "list_rank", "reorder_priority", "risk_score",
                         "reorder_quantity", "available_inventory", "forecast_weekly_demand",
                         "final_inventory_decision")


def markdown_list(risk: DataFrame) -> DataFrame:
    """SKU-weeks to mark down or clear, by priority, score, excess, then sku_id and week."""
    rows = risk.where((F.col("markdown_clear_priority") != "NONE")
                      & (F.col("excess_inventory_units") > 0)
                      & (F.col("risk_level") != "HIGH"))
    order = [rank_of(F.col("markdown_clear_priority"), MARKDOWN_PRIORITY_ORDER).asc(),
             F.col("markdown_clear_score").desc(), F.col("excess_inventory_units").desc(),
             F.col("sku_id").asc(), F.col("week_start").asc()]
    ranked = global_rank(rows, order, "list_rank")
    return ranked.select("sku_id", "week_start", "list_rank", "markdown_clear_priority",
                         "markdown_clear_score", "excess_inventory_units",
                         "markdown_discount_percent", "markdown_clear_reason")


def top_risk_records(risk: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("risk_score").desc_nulls_last(), F.col("sku_id").asc(),
             F.col("week_start").asc()]
    return top_k(risk, order, k).select("sku_id", "week_start", "rank", "risk_score",
                                        "risk_level", "final_inventory_decision")


def zero_stock_skus(risk: DataFrame, k: int = 30) -> DataFrame:
    """SKUs most often without stock, with their mean forecast, stock, cover and score."""
    zero = F.col("available_inventory") == 0
    per = risk.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("forecast_weekly_demand").alias("mean_forecast"),
        F.avg("available_inventory").alias("mean_available"),
        F.avg("inventory_coverage_weeks").alias("mean_coverage_weeks"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.count(F.when(zero, 1)).alias("zero_stock_rows"))
    per = per.withColumn("zero_stock_pct", r2(F.col("zero_stock_rows") * 100.0 / F.col("rows")))
    order = [F.col("zero_stock_pct").desc(), F.col("sku_id").asc()]
    return top_k(per, order, k).select("sku_id", "rank", "rows", "mean_forecast",
                                       "mean_available", "mean_coverage_weeks",
                                       "mean_risk_score", "zero_stock_rows", "zero_stock_pct")


def stock_samples(risk: DataFrame, no_stock: int = 30, with_stock: int = 20) -> DataFrame:
    """First SKU-weeks without stock and first with stock, for a person to inspect."""
    order = [F.col("sku_id").asc(), F.col("week_start").asc()]
    cols = ["sku_id", "week_start", "sample", "seq", "available_inventory",
            "forecast_weekly_demand", "risk_score"]
    a = top_k(risk.where(F.col("available_inventory") == 0), order, no_stock, "seq") \
        .withColumn("sample", F.lit("no_stock")).select(*cols)
    b = top_k(risk.where(F.col("available_inventory") > 0), order, with_stock, "seq") \
        .withColumn("sample", F.lit("with_stock")).select(*cols)
    return a.unionByName(b)


def top_risky_skus(sku_risk: DataFrame, k: int = 10) -> DataFrame:
    order = [rank_of(F.col("risk_level"), LEVEL_ORDER).asc(),
             F.col("stockout_risk_score").desc(), F.col("overstock_risk_score").desc(),
             F.col("sales_at_risk").desc(), F.col("sku_id").asc()]
    return top_k(sku_risk, order, k).select("sku_id", "rank", "risk_level",
                                            "stockout_risk_score", "overstock_risk_score",
                                            "sales_at_risk")


def top_sales_at_risk(sku_risk: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("sales_at_risk").desc(), F.col("sku_id").asc()]
    return top_k(sku_risk.where(F.col("risk_level") == "HIGH"), order, k) \
        .select("sku_id", "rank", "sales_at_risk", "primary_risk")


def top_per_quadrant(grid: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` SKUs per quadrant, by the money that matters there.

    ``row_number() <= k`` over a per-quadrant window is planned as a
    group-limit, so only the top rows of each quadrant survive the shuffle.
    """
    q = F.col("decision_quadrant")
    money = (F.when(q.isin("Reorder Now", "Watch / Volatile"), F.col("sales_at_risk"))
             .when(q == "Markdown / Clear", F.col("capital_locked")))
    w = Window.partitionBy("decision_quadrant").orderBy(money.desc_nulls_last(),
                                                        F.col("sku_id").asc())
    return (grid.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("decision_quadrant", "rank", "sku_id", "sales_at_risk", "capital_locked"))
