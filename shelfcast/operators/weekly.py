"""The weekly SKU panel and its model features.

The panel is one row per SKU and Monday week, so per-SKU windows over it hold
at most one row per week of history and stay small however skewed sales are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.expr import last_non_null
from shelfcast.operators.joins import DAILY_ORDER, per_sku_side
from shelfcast.operators.rankings import global_rank

PANEL_CARRIED = ["product_name", "category", "list_price", "reorder_point", "on_hand_units",
                 "on_order_units", "lead_time_days", "promotion"]

PANEL_COLUMNS = ["sku_id", "week_start", "weekly_units_sold", *PANEL_CARRIED]

WEEKLY_LAGS = (1, 2, 3, 4, 8, 12, 13, 26, 52)

# Rolling means over the previous n rows and the rows each needs.
ROLLING_MEANS = ((4, 2), (8, 3), (12, 4))

# The model feature matrix, in training order.
FEATURE_COLUMNS = [
    "year", "month", "week", "quarter", "week_sin", "week_cos",
    "lag_1", "lag_2", "lag_3", "lag_4", "lag_8", "lag_12", "lag_13", "lag_26", "lag_52",
    "rolling_mean_4", "rolling_mean_8", "rolling_mean_12", "rolling_std_4",
    "inventory_gap", "total_inventory", "on_hand_units", "on_order_units", "reorder_point",
    "sku_id_enc", "seasonal_lag_52",
]


def sku_window() -> Window:
    return Window.partitionBy("sku_id").orderBy("week_start")


def build_weekly_panel(daily: DataFrame) -> DataFrame:
    """Sum units per SKU and Monday week; carry each column's last non-null value of the week.

    Partial sums and ``max_by`` run map-side, so a best seller's rows are
    combined before the shuffle. Rows are first grouped by their texts too: Spark
    sorts all rows to aggregate texts, but hashes them when only numbers are left.
    The recorded safety stock is carried too, where the daily rows have it.
    """
    numbered = "sku_row" in daily.columns
    order = F.col("sku_row") if numbered else F.struct(*[F.col(c) for c in DAILY_ORDER])
    recorded = [c for c in ("safety_level",) if c in daily.columns]
    carried = [*PANEL_CARRIED, *recorded]
    texts = [c for c in carried if isinstance(daily.schema[c].dataType, T.StringType)]
    last = {c: "_last" if c in texts else f"_last_{c}" for c in carried}
    aggs = [F.sum("units_sold").alias("weekly_units_sold"), F.max(order).alias("_last")]
    for c in carried:
        if c not in texts:
            aggs += [last_non_null(F.col(c), order).alias(c),
                     F.max(F.when(F.col(c).isNotNull(), order)).alias(last[c])]
    by_text = daily.groupBy("sku_id", "week_start", *texts).agg(*aggs)
    return by_text.groupBy("sku_id", "week_start").agg(
        F.sum("weekly_units_sold").alias("weekly_units_sold"),
        *[last_non_null(F.col(c), F.col(last[c])).alias(c) for c in carried]
    ).select(*PANEL_COLUMNS, *recorded)


def weekly_lag_features(panel: DataFrame) -> DataFrame:
    """Row-counted lags, guarded rolling means and the 4-row sample deviation."""
    w = sku_window()
    y = F.col("weekly_units_sold")
    cols = {f"lag_{n}": F.lag(y, n).over(w) for n in WEEKLY_LAGS}
    for n, need in ROLLING_MEANS:
        f = w.rowsBetween(-n, -1)
        cols[f"rolling_mean_{n}"] = F.when(F.count(y).over(f) >= need, F.avg(y).over(f))
    f4 = w.rowsBetween(-4, -1)
    cols["rolling_std_4"] = F.when(F.count(y).over(f4) >= 2,
                                   F.stddev_samp(y).over(f4)).otherwise(F.lit(0.0))
    out = panel.withColumns(cols).withColumn("seasonal_lag_52", F.col("lag_52"))
    return out


LAG_FEATURE_COLUMNS = ["sku_id", "week_start", "weekly_units_sold",
                       *[f"lag_{n}" for n in WEEKLY_LAGS],
                       "rolling_mean_4", "rolling_mean_8", "rolling_mean_12", "rolling_std_4",
                       "seasonal_lag_52"]


def weekly_calendar_features(panel: DataFrame) -> DataFrame:
    """Calendar parts of week_start and the cyclical week (week 53 lands on week 1)."""
    ws = F.col("week_start")
    week = F.weekofyear(ws)
    angle = F.lit(2 * math.pi) * week / F.lit(52.0)
    return panel.withColumns({
        "year": F.year(ws), "month": F.month(ws), "week": week, "quarter": F.quarter(ws),
        "week_sin": F.sin(angle), "week_cos": F.cos(angle),
    })


CALENDAR_FEATURE_COLUMNS = ["sku_id", "week_start", "year", "month", "week", "quarter",
                            "week_sin", "week_cos"]


def encode_sku(panel: DataFrame) -> DataFrame:
    """0-based SKU codes in text order of sku_id (code-point order), without gaps.

    The distinct SKUs are sorted across the cluster and numbered from
    per-partition offsets, so no single task holds the product range.
    """
    skus = panel.select("sku_id").where(F.col("sku_id").isNotNull()).distinct()
    ranked = global_rank(skus, [F.col("sku_id").asc()], "_r")
    return ranked.select("sku_id", (F.col("_r") - 1).cast("int").alias("sku_code"))


def apply_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``sku_id_enc``; SKUs missing from the code table get -1."""
    side = per_sku_side(codes.withColumnRenamed("sku_code", "sku_id_enc"))
    return (df.join(side, "sku_id", "left")
            .withColumn("sku_id_enc", F.coalesce(F.col("sku_id_enc"), F.lit(-1)).cast("double")))


def build_weekly_features(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """The ordered 26-column feature matrix plus keys and label.

    ``inventory_gap`` is stock on hand plus on order minus the 4-week mean
    demand; nulls are kept (backtests drop such rows, scoring fills 0).
    """
    x = weekly_calendar_features(weekly_lag_features(panel))
    x = x.withColumns({
        "total_inventory": F.coalesce(F.col("on_hand_units"), F.lit(0.0))
        + F.coalesce(F.col("on_order_units"), F.lit(0.0)),
    }).withColumn("inventory_gap", F.col("total_inventory") - F.col("rolling_mean_4"))
    x = apply_codes(x, codes)
    feats = [F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]
    return x.select("sku_id", "week_start", "weekly_units_sold", *feats)


def fill_features(features: DataFrame) -> DataFrame:
    """Nulls and non-finite values become 0, as the scoring path expects."""
    cols = {}
    for c in FEATURE_COLUMNS:
        v = F.col(c)
        cols[c] = F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")),
                         F.lit(0.0)).otherwise(v)
    return features.withColumns(cols)
