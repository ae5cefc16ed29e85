"""Forecast accuracy and logged-forecast views.

Accuracy is measured against realised weekly demand of the panel; the
forecast log holds the weekly forecasts past runs issued. Everything is a
grouped aggregation over (model) or (run, SKU) keys; leaderboards hold one
row per model, so their small ranking windows are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import (
    count_if,
    exact,
    last_non_null,
    round_exact,
    round_half_even as r2,
    wape,
)
from shelfcast.operators.risk import horizon_risk_scores

BASELINE_MODEL = "seasonal_naive"
# A tie on cv_wape goes to the first model in this list.
MODEL_PREFERENCE = ("gbt_shallow", "gbt_deep")


def latest_runs(log: DataFrame) -> DataFrame:
    """Each SKU's latest run (greatest issued_at, then greatest run_id): its log rows."""
    latest = log.groupBy("sku_id").agg(F.max(F.struct("issued_at", "run_id")).alias("_l"))
    latest = latest.select("sku_id", F.col("_l.run_id").alias("run_id"))
    return log.join(latest, ["sku_id", "run_id"])


def forecast_totals(log: DataFrame) -> DataFrame:
    weeks = F.sort_array(F.collect_list(F.struct(
        F.col("forecast_week").cast("int").alias("forecast_week"),
        F.col("week_start_date").alias("week_start"),
        F.col("predicted_demand").alias("predicted_demand"))))
    return log.groupBy("run_id", "sku_id").agg(
        F.first("model_name").alias("model_name"),
        F.count(F.lit(1)).cast("int").alias("horizon_weeks"),
        round_exact(F.sum(exact("predicted_demand"))).alias("total_forecast_units"),
        round_exact(F.sum(exact("lower_bound_80"))).alias("total_lower_80"),
        round_exact(F.sum(exact("upper_bound_80"))).alias("total_upper_80"),
        round_exact(F.avg(exact("predicted_demand"))).alias("mean_forecast"),
        F.max("predicted_demand").alias("peak_forecast"),
        weeks.alias("weeks"))


def inventory_alignment(log: DataFrame, overstock_factor: float = 1.5) -> DataFrame:
    runs = latest_runs(log)
    wk1 = F.col("forecast_week") == 1
    out = runs.groupBy("sku_id", "run_id").agg(
        F.sum("predicted_demand").alias("horizon_demand"),
        F.coalesce(F.max(F.when(wk1, F.coalesce(F.col("on_hand_units"), F.lit(0.0))
                                + F.coalesce(F.col("on_order_units"), F.lit(0.0)))),
                   F.lit(0.0)).alias("available"))
    verdict = (F.when(F.col("horizon_demand") > F.col("available"), "REPLENISH")
               .when(F.col("available") > overstock_factor * F.col("horizon_demand"), "OVERSTOCK")
               .otherwise("ALIGNED"))
    return out.withColumn("verdict", verdict)


def last_list_price(panel: DataFrame) -> DataFrame:
    return panel.groupBy("sku_id").agg(
        last_non_null(F.col("list_price"), F.col("week_start")).alias("_lp"))


def horizon_risk(log: DataFrame, panel: DataFrame, lead_weeks: int = 1) -> DataFrame:
    """Horizon risk of each SKU's latest logged run."""
    runs = latest_runs(log)
    wk1 = F.col("forecast_week") == 1
    per = runs.groupBy("sku_id", "run_id").agg(
        F.sum("predicted_demand").alias("F_total"), F.count(F.lit(1)).alias("weeks"),
        F.coalesce(F.max(F.when(wk1, F.coalesce(F.col("on_hand_units"), F.lit(0.0)))),
                   F.lit(0.0)).alias("I"),
        F.coalesce(F.max(F.when(wk1, F.coalesce(F.col("on_order_units"), F.lit(0.0)))),
                   F.lit(0.0)).alias("O"),
        F.collect_list(F.struct("forecast_week", "predicted_demand")).alias("_w"))
    lead = F.least(F.lit(lead_weeks), F.col("weeks"))
    per = per.withColumn("lead_demand", F.aggregate(
        F.filter(F.col("_w"), lambda s: s["forecast_week"] <= lead), F.lit(0.0),
        lambda a, s: a + s["predicted_demand"]))
    per = per.join(last_list_price(panel), "sku_id", "left") \
        .withColumn("price", F.coalesce(F.col("_lp"), F.lit(0.0)))
    out = horizon_risk_scores(per)
    return out.select("sku_id", "run_id", "days_of_supply", "stockout_risk_score",
                      "overstock_risk_score", "risk_score", "risk_level", "primary_risk",
                      "lead_time_demand", "sales_at_risk", "locked_capital", "recommendation")


def scored_log(log: DataFrame, panel: DataFrame) -> DataFrame:
    """Logged forecasts with the realised weekly demand; weeks not yet realised drop out."""
    actual = panel.select("sku_id", F.col("week_start").alias("week_start_date"),
                          F.col("weekly_units_sold").alias("actual"))
    return log.join(actual, ["sku_id", "week_start_date"]) \
        .withColumn("predicted", F.col("predicted_demand"))


def error_metrics(scored: DataFrame, by: str = "model_name") -> DataFrame:
    a, p = F.col("actual"), F.col("predicted")
    err = F.abs(a - p)
    agg = scored.groupBy(by).agg(
        F.avg(err).alias("_mae"), F.avg((a - p) * (a - p)).alias("_mse"),
        F.sum((a - p) * (a - p)).alias("_sse"),
        (F.var_pop(a) * F.count(a)).alias("_sst"),
        F.avg(err / F.when(a == 0, F.lit(1.0)).otherwise(F.abs(a)) * 100.0).alias("_mape"),
        F.sum(err).alias("_abs_err"), F.sum(F.abs(a)).alias("_abs_a"))
    r2v = F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0)) \
        .otherwise(1.0 - F.col("_sse") / F.col("_sst"))
    wv = F.when(F.col("_abs_a") == 0, F.lit(0.0)).otherwise(
        F.col("_abs_err") * 100.0 / F.col("_abs_a"))
    return agg.select(by, r2(F.col("_mae"), 4).alias("mae"),
                      r2(F.sqrt(F.col("_mse")), 4).alias("rmse"), r2(r2v, 4).alias("r2"),
                      r2(F.col("_mape"), 2).alias("mape"), r2(wv, 2).alias("wape"))


def leaderboard(scores: DataFrame, model_col: str = "model_name",
                wape_col: str = "cv_wape") -> DataFrame:
    """Gain over the seasonal naive baseline, ``beats_baseline``, one champion and a rank.

    ``scores`` has one row per model; the tiny table is ranked with plain windows.
    """
    m, cv = F.col(model_col), F.col(wape_col)
    whole = Window.partitionBy()
    x = scores.withColumn("baseline_wape", F.max(F.when(m == BASELINE_MODEL, cv)).over(whole))
    x = x.withColumn("improvement", F.col("baseline_wape") - cv)
    x = x.withColumn("improvement_percent",
                     F.when((F.col("baseline_wape") != 0),
                            F.col("improvement") / F.col("baseline_wape") * 100.0))
    x = x.withColumn("beats_baseline", cv < F.col("baseline_wape"))
    pref = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in MODEL_PREFERENCE]), m),
                      F.lit(len(MODEL_PREFERENCE) + 1))
    cand = (m != BASELINE_MODEL) & cv.isNotNull()
    best_w = Window.orderBy(F.when(cand, cv).asc_nulls_last(), pref, m)
    x = x.withColumn("_best", F.row_number().over(best_w) == 1)
    any_winner = F.max(F.when(F.col("_best") & cand & (cv < F.col("baseline_wape")), 1)) \
        .over(Window.partitionBy())
    champion = F.when(any_winner == 1, F.col("_best") & cand).otherwise(m == BASELINE_MODEL)
    x = x.withColumn("is_champion", F.coalesce(champion, F.lit(False)))
    rank_w = Window.orderBy(cv.asc_nulls_last(), m)
    return x.withColumn("rank", F.row_number().over(rank_w).cast("int")).drop("_best")


def compare_to_baseline(metrics: DataFrame) -> DataFrame:
    is_base = F.col("model_name") == BASELINE_MODEL
    x = metrics.withColumn("baseline_wape",
                           F.max(F.when(is_base, F.col("wape"))).over(Window.partitionBy())) \
        .where(~is_base).withColumnRenamed("wape", "model_wape")
    b, mw = F.col("baseline_wape"), F.col("model_wape")
    gain = F.when(b.isNull(), F.lit(None).cast("double")).when(b == 0, F.lit(0.0)) \
        .otherwise(r2((b - mw) / b * 100.0))
    verdict = (F.when(b.isNull() | mw.isNull(), F.lit(None).cast("string"))
               .when(mw < b, "better").when(mw > b, "worse").otherwise("equal"))
    return x.select("model_name", "baseline_wape", "model_wape",
                    gain.alias("wape_gain_percent"), verdict.alias("verdict"))


def lookup_model_metric(board: DataFrame, text: str = "gbt") -> DataFrame:
    needle = (text or "").strip().lower()
    hit = board.where(F.lower(F.col("model_name")).contains(needle))
    return hit.orderBy("rank").limit(1).select("model_name", F.col("cv_wape").alias("wape"))


def forecast_vs_actual(panel: DataFrame, log: DataFrame) -> DataFrame:
    runs = latest_runs(log).select("sku_id", F.col("week_start_date").alias("week_start"),
                                   F.col("predicted_demand").alias("forecast"))
    runs = runs.groupBy("sku_id", "week_start").agg(F.max("forecast").alias("forecast"))
    act = panel.select("sku_id", "week_start", F.col("weekly_units_sold").alias("actual"))
    keys = act.join(runs, ["sku_id", "week_start"], "full")
    base = panel.select("sku_id", F.date_add("week_start", 364).alias("week_start"),
                        F.col("weekly_units_sold").alias("baseline"))
    return keys.join(base, ["sku_id", "week_start"], "left") \
        .select("sku_id", "week_start", "actual", "forecast", "baseline")


def backfill_category(log: DataFrame, panel: DataFrame) -> DataFrame:
    first_cat = panel.groupBy("sku_id").agg(
        F.min_by(F.col("category"), F.when(F.col("category").isNotNull(), F.col("week_start")))
        .alias("category"))
    return log.select("run_id", "sku_id", "forecast_week").distinct() \
        .join(first_cat, "sku_id", "left") \
        .select("run_id", "sku_id", F.col("forecast_week").cast("int"), "category")


def log_accuracy_by_step(scored: DataFrame) -> DataFrame:
    """WAPE and scored rows per model and forecast step: how accuracy decays with the horizon."""
    return scored.groupBy("model_name", F.col("forecast_week").cast("int").alias("forecast_week")) \
        .agg(F.count(F.lit(1)).alias("scored_rows"),
             wape(F.col("actual"), F.col("predicted")).alias("wape"))


def log_model_scores(scored: DataFrame) -> DataFrame:
    """Rows scored and WAPE per logged model."""
    return scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        wape(F.col("actual"), F.col("predicted")).alias("cv_wape"))


def accuracy_by_step(scored: DataFrame) -> DataFrame:
    """Errors of forecasts beside their actuals, per ``forecast_week`` and, with null, over all."""
    actual, made = F.col("actual_units"), F.col("predicted_demand")
    inside = count_if(actual.between(F.col("lower_bound_80"), F.col("upper_bound_80")))
    found = scored.rollup("forecast_week").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.sum(actual).alias("actual_units"),
        F.sum(made).alias("forecast_units"), wape(actual, made).alias("wape"),
        (100.0 * inside / F.count(F.lit(1))).alias("within_bounds_percent"))
    return found.where(F.col("scored_rows") > 0)
