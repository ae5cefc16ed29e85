"""Training, backtesting, scoring and recursive forecasting jobs.

Stored under the run folder:

* ``models/folds/<model>/fold=<i>`` – scored validation rows of each fit;
* ``models/<model>``                – a model refitted on all feature rows;
* ``models/champion``               – the champion model and its manifest;
* ``models/sku_codes``              – the SKU code table the models use;
* ``history/champion_forecasts``    – every recursive forecast run, appended once.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.expr import round_half_even as r2
from shelfcast.operators import evaluation, forecast, models, reconcile, recursion, weekly
from shelfcast.operators.risk import horizon_risk_scores
from shelfcast.plans import stages
from shelfcast.sources import extracts, history
from shelfcast.sources.workspace import is_stored, lasting_path, table_path

SEASON = 52


#: Rolling-origin folds of a backtest.
FOLDS = 5


def _dir(spark, src, name, settings: models.BoostingSettings = models.DEFAULT_SETTINGS):
    return table_path(spark, src, f"models/{settings.key()}/{name}")


def checked_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly panel, after the series check; forecasting stops when the check fails."""
    panel = stages.weekly_panel(spark, source_dir)
    check = reconcile.validate_weekly_series(panel).first()
    if not check["passed"]:
        raise ValueError(f"weekly demand series failed validation: {check.asDict()}")
    return panel


def require_full_season(panel: DataFrame) -> None:
    """Stop when a SKU has under 52 weeks of history."""
    cov = reconcile.history_coverage(panel, SEASON).first()
    if cov["skus_short"]:
        raise ValueError(f"{cov['skus_short']} SKUs have under {SEASON} weeks of history")


def _features(spark, source_dir, panel):
    return weekly.build_weekly_features(panel, stages.sku_codes(spark, source_dir))


def backtest_gbt_models(spark: SparkSession, source_dir: str, k: int = FOLDS,
                        settings: models.BoostingSettings = models.DEFAULT_SETTINGS
                        ) -> DataFrame:
    """Both tree models over the rolling-origin folds, per fold and pooled.

    Rows with any null feature are dropped per fold; a SKU with under 52
    weeks has no 52-week lag, so it never enters a backtest.
    """
    panel = checked_panel(spark, source_dir)
    folds = forecast.rolling_origin_folds(panel, k)
    feats = _features(spark, source_dir, panel)
    return models.backtest_models(feats, folds, _dir(spark, source_dir, f"folds/k{k}", settings),
                                  settings=settings)


def _fit_all(spark, source_dir, model, settings):
    path = _dir(spark, source_dir, model, settings)
    if is_stored(spark, path + "/metadata"):
        return PipelineModel.load(path)
    feats = weekly.fill_features(_features(spark, source_dir, checked_panel(spark, source_dir)))
    m = models.fit(models.in_large_partitions(feats), model, settings)
    m.write().overwrite().save(path)
    return m


def _model_summary(spark, model_name, m, train_rows, settings):
    rows = [(model_name, settings.n_trees, train_rows, f, v, r)
            for f, v, r in models.feature_importance(m, k=len(weekly.FEATURE_COLUMNS))]
    return spark.createDataFrame(rows, "model string, n_trees int, train_rows long, "
                                       "feature string, importance double, rank int")


def train_gbt_shallow(spark: SparkSession, source_dir: str,
                      settings: models.BoostingSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """Fits and stores the depth-4 model on all SKUs' rows; returns its feature importances."""
    m = _fit_all(spark, source_dir, "gbt_shallow", settings)
    n = checked_panel(spark, source_dir).count()
    return _model_summary(spark, "gbt_shallow", m, n, settings)


def train_gbt_deep(spark: SparkSession, source_dir: str,
                   settings: models.BoostingSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """Fits and stores the depth-5 model on all SKUs' rows; returns its feature importances."""
    m = _fit_all(spark, source_dir, "gbt_deep", settings)
    n = checked_panel(spark, source_dir).count()
    return _model_summary(spark, "gbt_deep", m, n, settings)


LEADERBOARD_COLUMNS = ["model", "cv_wape", "baseline_wape", "improvement",
                       "improvement_percent", "beats_baseline", "is_champion"]


def train_champion(spark: SparkSession, source_dir: str, k: int = FOLDS, on_short: str = "skip",
                   settings: models.BoostingSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """Whole training job; stores fold results, leaderboard, champion model and manifest.

    Backtests skip rows that lack a full season before them; the champion is
    refitted on all rows. With ``on_short='error'`` SKUs under 52 weeks stop the job.
    """
    panel = checked_panel(spark, source_dir)
    if on_short == "error":
        require_full_season(panel)
    folds = forecast.rolling_origin_folds(panel, k)
    naive = forecast.backtest_seasonal_naive(panel, folds)
    trees = models.backtest_models(_features(spark, source_dir, panel), folds,
                                   _dir(spark, source_dir, f"folds/k{k}", settings), settings=settings)
    results = stages.save(spark, source_dir, f"models/{settings.key()}/k{k}/fold_results",
                          naive.unionByName(trees))
    pooled = results.where(F.col("fold").isNull()).select(
        "model", F.col("wape").alias("cv_wape"))
    board = evaluation.leaderboard(pooled, model_col="model").select(*LEADERBOARD_COLUMNS)
    board = stages.save(spark, source_dir, f"models/{settings.key()}/k{k}/leaderboard", board)
    champ = board.where("is_champion").select("model").first()
    champion = champ["model"] if champ else evaluation.BASELINE_MODEL
    cpath = _dir(spark, source_dir, f"k{k}/champion", settings)
    if champion in models.MODEL_SHAPES and not is_stored(spark, cpath + "/model/metadata"):
        m = _fit_all(spark, source_dir, champion, settings)
        m.write().overwrite().save(cpath + "/model")
    span = panel.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).first()
    manifest = {
        "champion": champion,
        "feature_order": weekly.FEATURE_COLUMNS,
        "data_span": [str(span["a"]), str(span["b"])],
        "scores": {r["model"]: r["cv_wape"] for r in board.collect()},
        "fold_scores": {},
    }
    for r in results.where(F.col("fold").isNotNull()).orderBy("model", "fold").collect():
        manifest["fold_scores"].setdefault(r["model"], []).append(r["wape"])
    if not is_stored(spark, cpath + "/manifest"):
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string") \
            .write.mode("overwrite").text(cpath + "/manifest")
    return board


def load_champion(spark: SparkSession, source_dir: str,
                  settings: models.BoostingSettings = models.DEFAULT_SETTINGS):
    """(champion name, fitted pipeline or None); trains first when nothing is stored."""
    cpath = _dir(spark, source_dir, f"k{FOLDS}/champion", settings)
    if not is_stored(spark, cpath + "/manifest"):
        train_champion(spark, source_dir, settings=settings)
    manifest = json.loads(spark.read.text(cpath + "/manifest").first()[0])
    name = manifest["champion"]
    model = PipelineModel.load(cpath + "/model") if name in models.MODEL_SHAPES else None
    return name, model


def batch_predict(spark: SparkSession, source_dir: str,
                  settings: models.BoostingSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """Scores every weekly feature row with the stored champion."""
    name, model = load_champion(spark, source_dir, settings)
    panel = checked_panel(spark, source_dir)
    if model is None:
        return forecast.seasonal_naive_fallback(panel).select(
            "sku_id", "week_start", F.col("forecast_weekly_demand").alias("predicted_demand"))
    feats = weekly.fill_features(_features(spark, source_dir, panel))
    return models.predict(model, feats).select("sku_id", "week_start", "predicted_demand")


def feature_importance(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    name, model = load_champion(spark, source_dir)
    rows = models.feature_importance(model, k) if model is not None else []
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def champion_predictor(spark: SparkSession, source_dir: str,
                       settings: models.BoostingSettings = models.DEFAULT_SETTINGS):
    name, model = load_champion(spark, source_dir, settings)
    if model is None:
        return recursion.seasonal_naive_step
    return model.transform


def recursive_forecast(spark: SparkSession, source_dir: str, horizon: int = 6,
                       settings: models.BoostingSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """Champion forecast 1..h weeks ahead for every SKU; appended to the forecast history."""
    if not 6 <= horizon <= 8:
        raise ValueError("horizon must be 6 to 8 weeks")
    name, _ = load_champion(spark, source_dir, settings)
    out = recursion.recursive_forecast(checked_panel(spark, source_dir),
                                       champion_predictor(spark, source_dir, settings), horizon,
                                       codes=stages.sku_codes(spark, source_dir))
    out = stages.save(spark, source_dir, f"forecasts/horizon{horizon}", out)
    # The champion's own runs go to their own history table, beside the one
    # rebuilt from the forecast log.
    path = lasting_path(spark, source_dir, "history/champion_forecasts")
    hist = out.select(
        F.lit(_run_id(spark, source_dir, horizon)).cast("long").alias("run_id"),
        F.current_timestamp().alias("issued_at"), F.lit(name).alias("model_name"), "sku_id",
        "forecast_week", F.date_format("week_start", "yyyy-MM-dd").alias("week_start"),
        "predicted_demand", "lower_bound_80", "upper_bound_80", "on_hand_units",
        "on_order_units")
    history.append_runs(spark, hist, path)
    return out


def replayed_forecast(panel: DataFrame, champion: str, horizon: int = 6,
                      settings: models.BoostingSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """The champion's forecast as if made ``horizon`` weeks before the panel's last week.

    Only earlier rows are known: the kind of model that is champion is fitted on
    them anew, with SKU codes of their own, so later demand changes nothing.
    Returns every forecast that has an actual by now, beside it.
    """
    if not 6 <= horizon <= 8:
        raise ValueError("horizon must be 6 to 8 weeks")
    last = panel.agg(F.max("week_start")).first()[0]
    cutoff = F.date_sub(F.lit(last).cast("date"), 7 * horizon)
    known = panel.where(F.col("week_start") < cutoff)
    codes = weekly.encode_sku(known)
    predictor = recursion.seasonal_naive_step
    if champion in models.MODEL_SHAPES:
        rows = weekly.fill_features(weekly.build_weekly_features(known, codes))
        predictor = models.fit(models.in_large_partitions(rows), champion, settings).transform
    made = recursion.recursive_forecast(known, predictor, horizon, codes=codes)
    actual = panel.where(F.col("week_start") >= cutoff).select(
        "sku_id", "week_start", F.col("weekly_units_sold").alias("actual_units"))
    return made.join(actual, ["sku_id", "week_start"]).select(
        "sku_id", "forecast_week", "week_start", "actual_units", "predicted_demand",
        "lower_bound_80", "upper_bound_80")


def champion_forecast_accuracy(spark: SparkSession, source_dir: str, horizon: int = 6,
                               settings: models.BoostingSettings = models.DEFAULT_SETTINGS
                               ) -> DataFrame:
    """How close the champion's forecast of the last weeks came, per step and over all steps.

    The scored forecasts are stored beside their actuals.
    """
    name, _ = load_champion(spark, source_dir, settings)
    scored = replayed_forecast(checked_panel(spark, source_dir), name, horizon, settings)
    scored = stages.save(spark, source_dir,
                         f"models/{settings.key()}/k{FOLDS}/replay/horizon{horizon}", scored)
    return evaluation.accuracy_by_step(scored).withColumn("model", F.lit(name)).select(
        "forecast_week", "model", "scored_rows", "actual_units", "forecast_units", "wape",
        "within_bounds_percent")


def _run_id(spark, source_dir, horizon):
    """A run id fixed by the inputs and code, so a retried run appends nothing new."""
    import zlib

    return zlib.crc32(f"{table_path(spark, source_dir, '')}|{horizon}".encode())


def recursive_forecast_closed_form(spark: SparkSession, source_dir: str,
                                   horizon: int = 6) -> DataFrame:
    out = recursion.recursive_forecast(checked_panel(spark, source_dir),
                                       recursion.four_week_mean, horizon)
    return out.select("sku_id", "forecast_week", "week_start", "predicted_demand",
                      "lower_bound_80", "upper_bound_80")


# ------------------------------------------------------------- score requests

REQUEST_COLUMNS = ["request_id", "sku_id", "forecast_weeks", "lead_time_weeks", "status"]


def validate_requests(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Defaults, ranges, retries counted once, unknown and short-history SKUs rejected."""
    req = requests.dropDuplicates(["request_id"]).select(
        "request_id", F.col("sku_id").cast("string").alias("sku_id"),
        F.coalesce(F.col("forecast_weeks").cast("int"), F.lit(6)).alias("forecast_weeks"),
        F.coalesce(F.col("lead_time_weeks").cast("int"), F.lit(1)).alias("lead_time_weeks"))
    weeks = panel.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_rows"))
    j = req.join(weeks, "sku_id", "left")
    fw, lt = F.col("forecast_weeks"), F.col("lead_time_weeks")
    status = (F.when(F.col("sku_id").isNull(), "missing_sku")
              .when((fw < 6) | (fw > 8), "bad_forecast_weeks")
              .when((lt < 1) | (lt > 8), "bad_lead_time")
              .when(F.col("_rows").isNull(), "unknown_sku")
              .when(F.col("_rows") < SEASON, "short_history")
              .otherwise("ok"))
    return j.withColumn("status", status).select(*REQUEST_COLUMNS)


def validate_score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    req = extracts.read_input(spark, source_dir, "score_requests")
    out = validate_requests(req, stages.weekly_panel(spark, source_dir))
    stages.save(spark, source_dir, "requests/rejects", out.where(F.col("status") != "ok"))
    return out


REPLY_COLUMNS = ["request_id", "sku_id", "forecast_weeks", "lead_time_weeks",
                 "total_forecast_units", "days_of_supply", "risk_score", "risk_level",
                 "primary_risk", "recommendation", "sales_at_risk", "locked_capital"]


def score_requests(valid: DataFrame, forecast8: DataFrame, panel: DataFrame) -> DataFrame:
    """Replies for valid requests from an 8-week forecast per SKU (a prefix is the h-week one)."""
    ok = valid.where(F.col("status") == "ok")
    f = forecast8.select("sku_id", "forecast_week", "predicted_demand", "on_hand_units",
                         "on_order_units")
    j = ok.join(f, "sku_id").where(F.col("forecast_week") <= F.col("forecast_weeks"))
    wk1 = F.col("forecast_week") == 1
    per = j.groupBy("request_id", "sku_id", "forecast_weeks", "lead_time_weeks").agg(
        F.sum("predicted_demand").alias("F_total"), F.count(F.lit(1)).alias("weeks"),
        F.coalesce(F.max(F.when(wk1, F.col("on_hand_units"))), F.lit(0.0)).alias("I"),
        F.coalesce(F.max(F.when(wk1, F.col("on_order_units"))), F.lit(0.0)).alias("O"),
        F.sum(F.when(F.col("forecast_week") <= F.col("lead_time_weeks"),
                     F.col("predicted_demand")).otherwise(0.0)).alias("lead_demand"))
    price = evaluation.last_list_price(panel)
    per = per.join(price, "sku_id", "left").withColumn("price", F.coalesce(F.col("_lp"), F.lit(0.0)))
    out = horizon_risk_scores(per).withColumn("total_forecast_units", r2(F.col("F_total")))
    return out.select(*REPLY_COLUMNS)


def batch_score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates all requests, forecasts each requested SKU once, scores horizon risk."""
    panel = checked_panel(spark, source_dir)
    valid = validate_score_requests(spark, source_dir)
    skus = valid.where(F.col("status") == "ok").select("sku_id").distinct()
    f8 = recursion.recursive_forecast(panel.join(skus, "sku_id", "left_semi"),
                                      champion_predictor(spark, source_dir), 8,
                                      codes=stages.sku_codes(spark, source_dir))
    replies = score_requests(valid, f8, panel)
    return stages.save(spark, source_dir, "requests/replies", replies)


def reply_schema() -> str:
    return ("request_id bigint, sku_id string, forecast_weeks int, lead_time_weeks int, "
            "total_forecast_units double, days_of_supply double, risk_score double, "
            "risk_level string, primary_risk string, recommendation string, "
            "sales_at_risk double, locked_capital double")
