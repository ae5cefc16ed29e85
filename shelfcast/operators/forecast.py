"""Seasonal naive forecasts, rolling-origin folds and their backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import count_if, wape
from shelfcast.operators.weekly import sku_window

SEASON_DAYS = 364


def _floor0_keep_null(c):
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))


def _year_before(panel: DataFrame, name: str) -> DataFrame:
    """Panel values re-keyed to the week 364 days later, for an equi-join."""
    return panel.select("sku_id", F.date_add("week_start", SEASON_DAYS).alias("week_start"),
                        F.col("weekly_units_sold").alias(name))


def seasonal_naive_rows(panel: DataFrame, season: int = 52) -> DataFrame:
    """Demand of the SKU's row ``season`` rows earlier, floored at 0; null when absent."""
    lagged = F.lag("weekly_units_sold", season).over(sku_window())
    return panel.select("sku_id", "week_start", "weekly_units_sold",
                        _floor0_keep_null(lagged).alias("seasonal_naive_forecast"))


def seasonal_naive_by_date(panel: DataFrame) -> DataFrame:
    """Demand exactly 364 days earlier, floored at 0; rows without that week are left out."""
    prev = _year_before(panel, "_prev")
    return (panel.select("sku_id", "week_start", "weekly_units_sold")
            .join(prev, ["sku_id", "week_start"], "inner")
            .select("sku_id", "week_start", "weekly_units_sold",
                    F.greatest(F.col("_prev"), F.lit(0.0)).alias("seasonal_naive_forecast")))


def seasonal_naive_fallback(panel: DataFrame) -> DataFrame:
    """Last year's same week floored at 0, else the row's own demand."""
    prev = _year_before(panel, "_prev")
    return (panel.select("sku_id", "week_start", "weekly_units_sold")
            .join(prev, ["sku_id", "week_start"], "left")
            .select("sku_id", "week_start", "weekly_units_sold",
                    F.coalesce(_floor0_keep_null(F.col("_prev")),
                               F.col("weekly_units_sold")).alias("forecast_weekly_demand")))


def seasonal_naive_future(panel: DataFrame, horizon: int = 6) -> DataFrame:
    """For steps 1..h after each SKU's last week: demand 364 days before, not floored."""
    last = panel.groupBy("sku_id").agg(F.max("week_start").alias("_last"))
    steps = last.select("sku_id", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("week_start", F.date_add("_last", F.col("step") * 7))
    prev = _year_before(panel, "forecast")
    return (steps.join(prev, ["sku_id", "week_start"], "left")
            .select("sku_id", F.col("step").cast("int").alias("step"), "week_start",
                    "forecast"))


def baseline_evaluation(naive_rows: DataFrame) -> DataFrame:
    """WAPE of the row-based seasonal naive forecast over all history, with coverage counts."""
    f = F.col("seasonal_naive_forecast")
    y = F.col("weekly_units_sold")
    scored = f.isNotNull()
    return naive_rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(scored).alias("scored_rows"),
        count_if(~scored).alias("unscored_rows"),
        wape(F.when(scored, y), F.when(scored, f)).alias("wape"))


def rolling_origin_folds(panel: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds over the distinct weeks of all SKUs.

    The distinct weeks are one row per week of the calendar span, so numbering
    them in one ordered window is bounded by the span, not by the data.
    """
    weeks = panel.select("week_start").distinct()
    n = weeks.count()
    if n < k + 3:
        raise ValueError(f"{n} distinct weeks; rolling-origin backtest needs at least {k + 3}")
    v = max(1, n // (k + 1))
    idx = weeks.select("week_start", F.row_number().over(Window.orderBy("week_start"))
                       .alias("i"))
    folds = panel.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    f = F.col("fold")
    bounds = folds.select(
        "fold", F.lit(1).alias("ts"), (f * v).alias("te"),
        (f * v + 1).alias("vs"), (f * v + v).alias("ve"))
    j = F.broadcast(bounds)
    out = idx.join(j, (idx.i >= j.ts) & (idx.i <= j.ve))
    return (out.groupBy("fold").agg(
        F.min(F.when(F.col("i") == F.col("ts"), F.col("week_start"))).alias("train_start"),
        F.min(F.when(F.col("i") == F.col("te"), F.col("week_start"))).alias("train_end"),
        F.min(F.when(F.col("i") == F.col("vs"), F.col("week_start"))).alias("val_start"),
        F.min(F.when(F.col("i") == F.col("ve"), F.col("week_start"))).alias("val_end"))
        .select("fold", "train_start", "train_end", "val_start", "val_end",
                (F.col("fold") * v).cast("int").alias("train_weeks"),
                F.lit(v).cast("int").alias("val_weeks")))


FOLD_RESULT_COLUMNS = ["model", "fold", "train_start", "train_end", "val_start", "val_end",
                       "wape", "train_rows", "validation_rows"]


def fold_results(scored: DataFrame, folds: DataFrame, model: str,
                 with_train_rows: DataFrame | None = None) -> DataFrame:
    """Per-fold and pooled WAPE from rows (fold, actual, predicted)."""
    per = scored.groupBy("fold").agg(wape(F.col("actual"), F.col("predicted")).alias("wape"),
                                     F.count(F.lit(1)).alias("validation_rows"))
    per = per.join(F.broadcast(folds.select("fold", "train_start", "train_end", "val_start",
                                            "val_end")), "fold")
    if with_train_rows is not None:
        per = per.join(with_train_rows, "fold", "left")
    else:
        per = per.withColumn("train_rows", F.lit(None).cast("long"))
    pooled = scored.agg(wape(F.col("actual"), F.col("predicted")).alias("wape"),
                        F.count(F.lit(1)).alias("validation_rows"))
    pooled = pooled.where(F.col("validation_rows") > 0).select(
        F.lit(None).cast("int").alias("fold"),
        *[F.lit(None).cast("date").alias(c) for c in
          ("train_start", "train_end", "val_start", "val_end")],
        "wape", F.lit(None).cast("long").alias("train_rows"), "validation_rows")
    out = per.select(F.col("fold").cast("int"), "train_start", "train_end", "val_start",
                     "val_end", "wape", F.col("train_rows").cast("long"),
                     F.col("validation_rows").cast("long")).unionByName(pooled)
    return out.select(F.lit(model).alias("model"), *FOLD_RESULT_COLUMNS[1:])


def backtest_seasonal_naive(panel: DataFrame, folds: DataFrame) -> DataFrame:
    """Seasonal naive per fold, looking only into that fold's training weeks."""
    fb = F.broadcast(folds.select("fold", "train_start", "train_end", "val_start", "val_end"))
    val = panel.select("sku_id", "week_start", F.col("weekly_units_sold").alias("actual"))
    val = val.join(fb, (val.week_start >= fb.val_start) & (val.week_start <= fb.val_end))
    prev = panel.select("sku_id", F.col("week_start").alias("_pw"),
                        F.col("weekly_units_sold").alias("_prev"))
    j = val.join(prev, (val.sku_id == prev.sku_id)
                 & (prev._pw == F.date_sub(val.week_start, SEASON_DAYS)))
    j = j.where((F.col("_pw") >= F.col("train_start")) & (F.col("_pw") <= F.col("train_end")))
    scored = j.select("fold", "actual", F.greatest(F.col("_prev"), F.lit(0.0)).alias("predicted"))
    return fold_results(scored, folds, "seasonal_naive")
