"""Jobs over the composite weekly risk table and the SKU supply-risk table.

The weekly risk table is scored once and stored; the reorder and markdown
lists, summaries, audits and samples all read that stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.expr import clip, count_if, round_half_even as r2
from shelfcast.operators import models, profile, rankings, risk
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.plans import model_jobs, stages


def _risk(spark, src):
    return stages.weekly_risk(spark, src)


def _publish_lists(spark, src, table, folder):
    stages.save(spark, src, f"{folder}/reorder_list", rankings.reorder_list(table))
    stages.save(spark, src, f"{folder}/markdown_list", rankings.markdown_list(table))
    return table


def weekly_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores every SKU-week once and publishes the risk table and both action lists."""
    return _publish_lists(spark, source_dir, stages.weekly_risk(spark, source_dir), "published")


def champion_weekly_risk(spark: SparkSession, source_dir: str,
                         settings: models.BoostingSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """Weekly risk by the stored champion's forecast and the safety stock recorded with the counts.

    Its risk table and action lists are published beside those of the
    seasonal-naive forecast.
    """
    predicted = model_jobs.batch_predict(spark, source_dir, settings) \
        .withColumnRenamed("predicted_demand", "forecast_weekly_demand")
    panel = stages.weekly_panel(spark, source_dir)
    table = risk.score_weekly_risk(panel.join(predicted, ["sku_id", "week_start"]),
                                   risk.RiskPolicy(recorded_safety=True))
    folder = f"published/champion/{settings.key()}"
    table = stages.save(spark, source_dir, f"{folder}/weekly_risk", table)
    return _publish_lists(spark, source_dir, table, folder)


def inventory_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select(*risk.INVENTORY_POSITION_COLUMNS)


def composite_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select(*risk.COMPOSITE_COLUMNS)


def risk_explanation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select(*risk.EXPLANATION_COLUMNS)


def reorder_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select(*risk.REORDER_PLAN_COLUMNS)


def excess_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select(*risk.EXCESS_COLUMNS)


def markdown_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select(*risk.MARKDOWN_COLUMNS)


def inventory_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select(*risk.DECISION_COLUMNS)


def reorder_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.save(spark, source_dir, "published/reorder_list",
                       rankings.reorder_list(_risk(spark, source_dir)))


def markdown_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.save(spark, source_dir, "published/markdown_list",
                       rankings.markdown_list(_risk(spark, source_dir)))


def reorder_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the reorder list; one row also when the list is empty."""
    lst = rankings.reorder_list(_risk(spark, source_dir))
    p = F.col("reorder_priority")
    s = lst.agg(F.count(F.lit(1)).alias("records"),
                F.coalesce(F.sum("reorder_quantity"), F.lit(0)).cast("long")
                .alias("total_reorder_units"),
                count_if(p == "CRITICAL").alias("critical"), count_if(p == "HIGH").alias("high"),
                count_if(p == "MEDIUM").alias("medium"), count_if(p == "LOW").alias("low"))
    alert = (F.when(F.col("critical") > 0, "CRITICAL").when(F.col("high") > 0, "HIGH")
             .when(F.col("medium") > 0, "MEDIUM").when(F.col("low") > 0, "LOW")
             .otherwise("NONE"))
    return s.withColumn("alert", alert)


def markdown_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lst = rankings.markdown_list(_risk(spark, source_dir))
    p = F.col("markdown_clear_priority")
    s = lst.agg(F.count(F.lit(1)).alias("records"),
                F.coalesce(F.sum("excess_inventory_units"), F.lit(0.0)).alias("total_excess_units"),
                count_if(p == "HIGH").alias("high"), count_if(p == "MEDIUM").alias("medium"),
                count_if(p == "LOW").alias("low"))
    alert = (F.when(F.col("high") > 0, "HIGH").when(F.col("medium") > 0, "MEDIUM")
             .when(F.col("low") > 0, "LOW").otherwise("NONE"))
    return s.withColumn("alert", alert)


def risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = F.coalesce(F.col("risk_score"), F.lit(0.0))
    return _risk(spark, source_dir).agg(
        F.count(F.lit(1)).alias("total_rows"), count_if(s >= 70).alias("high_rows"),
        count_if((s >= 40) & (s < 70)).alias("medium_rows"), count_if(s < 40).alias("low_rows"),
        F.avg(s).alias("mean_score"), F.min(s).alias("min_score"), F.max(s).alias("max_score"))


def top_risk_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_risk_records(_risk(spark, source_dir))


def zero_stock_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.zero_stock_skus(_risk(spark, source_dir))


def stock_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.stock_samples(_risk(spark, source_dir))


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.histogram(_risk(spark, source_dir), "risk_score", 20)


def formula_audit(spark: SparkSession, source_dir: str, fail: bool = True) -> DataFrame:
    """Recomputes available stock and lead-time demand from the panel; fails on mismatches."""
    panel = stages.weekly_panel(spark, source_dir).select(
        "sku_id", "week_start", F.col("on_hand_units").alias("_oh"),
        F.col("on_order_units").alias("_oo"), F.col("lead_time_days").alias("_lt"))
    r = _risk(spark, source_dir).join(panel, ["sku_id", "week_start"], "left")
    a2 = F.greatest(F.coalesce(F.col("_oh"), F.lit(0.0)) + F.coalesce(F.col("_oo"), F.lit(0.0)),
                    F.lit(0.0))
    lt = clip(F.coalesce(F.col("_lt"), F.lit(14.0)), 1.0, 365.0)
    d2 = F.col("forecast_weekly_demand") * lt / 7.0
    out = r.agg(F.count(F.lit(1)).alias("rows_checked"),
                count_if(F.abs(F.col("available_inventory") - a2) > 0.01)
                .alias("available_mismatch"),
                count_if(F.abs(F.col("lead_time_demand") - d2) > 0.01)
                .alias("lead_time_demand_mismatch"))
    if fail:
        row = out.first()
        if row["available_mismatch"] or row["lead_time_demand_mismatch"]:
            raise AssertionError(f"risk formula audit failed: {row.asDict()}")
    return out


def stockout_rule_audit(spark: SparkSession, source_dir: str, cover_weeks: float = 4.0) -> DataFrame:
    r = _risk(spark, source_dir)
    expected = F.when((F.col("projected_inventory") <= 0)
                      | (F.col("inventory_coverage_weeks") <= cover_weeks), "YES").otherwise("NO")
    return r.agg(F.count(F.lit(1)).alias("rows_checked"),
                 count_if(~F.col("stockout_flag").eqNullSafe(expected)).alias("mismatches"),
                 count_if(F.col("stockout_flag") == "YES").alias("yes_rows"))


def forecast_vs_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _risk(spark, source_dir)
    f, a = F.col("forecast_weekly_demand"), F.col("available_inventory")
    ratio = F.when(a > 0, f / a)
    one = r.agg(F.count(F.lit(1)).alias("rows"), count_if(f > a).alias("forecast_above_stock"),
                count_if(f <= a).alias("forecast_within_stock"), count_if(a == 0).alias("no_stock"),
                F.avg(ratio).alias("ratio_mean"), F.min(ratio).alias("ratio_min"),
                F.max(ratio).alias("ratio_max")).withColumn("measure", F.lit("ratio"))
    median = exact_quantiles(r.select(F.lit("ratio").alias("measure"), ratio.alias("value")),
                             ["measure"], [0.5])
    return one.join(F.broadcast(median), "measure", "left").select(
        "rows", "forecast_above_stock", "forecast_within_stock", "no_stock", "ratio_mean",
        "ratio_min", F.col("q")[0].alias("ratio_median"), "ratio_max")


BUCKET_SPECS = [
    ("lead_time_days", [7.0, 14.0, 21.0, 30.0, 60.0, None]),
    ("inventory_coverage_weeks", [1.0, 2.0, 4.0, 8.0, 12.0, 20.0, None]),
    ("risk_score", [20.0, 40.0, 60.0, 70.0, 80.0, 90.0, 100.0]),
]


def bucket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.bucket_distribution(_risk(spark, source_dir), BUCKET_SPECS)


def position_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _risk(spark, source_dir)
    p, q = F.col("projected_inventory"), F.col("reorder_quantity")
    return r.agg(count_if(p <= 0).alias("projected_le_0"), count_if(p > 0).alias("projected_gt_0"),
                 count_if(F.col("safety_level") <= 0).alias("safety_le_0"),
                 count_if(q > 0).alias("reorder_needed"), count_if(q == 0).alias("no_reorder"),
                 F.coalesce(F.sum(q), F.lit(0)).cast("long").alias("total_reorder_units"))


def quality_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.quality_warnings(_risk(spark, source_dir))


def stock_sign_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = stages.raw(spark, source_dir, "inventory_snapshots")
    cl = stages.clean_snapshots(spark, source_dir)
    daily = stages.daily_table(spark, source_dir)
    panel = stages.weekly_panel(spark, source_dir)
    r = _risk(spark, source_dir)
    specs = [("raw", raw, "on_hand_units"), ("raw", raw, "on_order_units"),
             ("clean", cl, "on_hand_units"), ("clean", cl, "on_order_units"),
             ("daily", daily, "on_hand_units"), ("weekly", panel, "on_hand_units"),
             ("risk", r, "available_inventory")]
    return profile.stock_sign_profile(specs)


def inventory_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One long report: every diagnostic as (section, metric, value) rows, written once."""
    parts = {
        "stock_sign_profile": stock_sign_profile(spark, source_dir),
        "formula_audit": formula_audit(spark, source_dir, fail=False),
        "stockout_rule_audit": stockout_rule_audit(spark, source_dir),
        "forecast_vs_stock": forecast_vs_stock(spark, source_dir),
        "position_audit": position_audit(spark, source_dir),
        "bucket_distribution": bucket_distribution(spark, source_dir),
        "stock_samples": stock_samples(spark, source_dir),
        "quality_warnings": quality_warnings(spark, source_dir),
    }
    report = profile.long_report(parts)
    return stages.save(spark, source_dir, "reports/inventory_diagnostics", report)


# ----------------------------------------------------------- SKU supply risk

def sku_supply_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.sku_risk(spark, source_dir)


def decision_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.decision_grid(spark, source_dir)


def business_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = stages.sku_risk(spark, source_dir).where(
        F.col("sku_id").isNotNull() & F.col("risk_level").isNotNull()
        & F.col("primary_risk").isNotNull())
    lv, pr = F.col("risk_level"), F.col("primary_risk")
    out = s.agg(F.count(F.lit(1)).alias("total_skus"),
                r2(F.coalesce(F.sum("sales_at_risk"), F.lit(0.0))).alias("total_sales_at_risk"),
                r2(F.coalesce(F.sum("capital_locked"), F.lit(0.0))).alias("total_capital_locked"),
                count_if(lv == "HIGH").alias("high_risk_skus"),
                count_if(lv == "MEDIUM").alias("medium_risk_skus"),
                count_if(lv == "LOW").alias("low_risk_skus"),
                count_if(pr == "STOCKOUT").alias("stockout_skus"),
                count_if(pr == "OVERSTOCK").alias("overstock_skus"),
                count_if(pr == "BALANCED").alias("balanced_skus"))
    return stages.save(spark, source_dir, "published/business_summary", out)


def top_risky_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_risky_skus(stages.sku_risk(spark, source_dir))


def top_sales_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_sales_at_risk(stages.sku_risk(spark, source_dir))


def top_per_quadrant(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_per_quadrant(stages.decision_grid(spark, source_dir))


def decision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    g = stages.decision_grid(spark, source_dir)
    q = F.col("decision_quadrant")

    def total(c):
        return r2(F.coalesce(F.sum(c), F.lit(0.0)))

    return g.agg(total("sales_at_risk").alias("total_sales_at_risk"),
                 total("capital_locked").alias("total_capital_locked"),
                 total(F.when(q == "Markdown / Clear", F.col("capital_locked")))
                 .alias("markdown_capital_locked"),
                 total(F.when(q == "Reorder Now", F.col("sales_at_risk")))
                 .alias("reorder_sales_at_risk"))


LABELS = [
    ("decision_quadrant", ["Reorder Now", "Markdown / Clear", "Watch / Volatile", "Healthy"]),
    ("primary_risk", ["STOCKOUT", "OVERSTOCK", "BALANCED"]),
    ("risk_level", ["HIGH", "MEDIUM", "LOW"]),
]


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.label_distribution(stages.decision_grid(spark, source_dir), LABELS)
