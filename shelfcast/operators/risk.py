"""Inventory risk models.

* Composite weekly risk (per SKU-week): stock position against lead-time
  demand, six weighted pressures, reorder and markdown plans, decisions.
* Supply risk (per SKU, from sales history): days of supply and tiered
  stockout / overstock scores, money at risk, decision grid.
* Horizon risk (per SKU, from a forward forecast): the same tiers over the
  forecast horizon with the overstock tiers in days of a longer scale.
* Rolling risk (per daily row): gap between recent demand and stock.

All are column expressions over one row, so they compile into the same
code-generated stage as the scan or join that feeds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.expr import band, clip, first_match, pct, round_half_even as r2


@dataclass(frozen=True)
class RiskPolicy:
    """Thresholds and defaults of the composite weekly risk model.

    With ``recorded_safety`` the safety stock recorded with each count is used:
    the reorder point stands in where none is recorded, and 1.2 times the
    reorder point for a level of 0 or less. Otherwise it is the reorder point.
    """

    high: float = 70.0
    medium: float = 40.0
    cover_low_weeks: float = 4.0
    cover_target_weeks: float = 8.0
    cover_excess_weeks: float = 12.0
    cover_very_high_weeks: float = 24.0
    default_lead_time_days: float = 14.0
    high_lead_time_days: float = 21.0
    markdown_high: float = 70.0
    markdown_medium: float = 50.0
    recorded_safety: bool = False

    @property
    def critical(self) -> float:
        return max(self.high + 10.0, 80.0)

    @property
    def low(self) -> float:
        return max(self.medium - 15.0, 0.0)


DEFAULT_POLICY = RiskPolicy()

INVENTORY_POSITION_COLUMNS = [
    "sku_id", "week_start", "forecast_weekly_demand", "lead_time_days", "reorder_point",
    "safety_level", "available_inventory", "lead_time_demand", "projected_inventory",
    "risk_gap", "inventory_coverage_weeks"]

COMPOSITE_COLUMNS = ["sku_id", "week_start", "stockout_risk_score", "safety_gap_pressure",
                     "demand_pressure", "lead_time_pressure", "reorder_point_pressure",
                     "risk_score", "risk_level", "stockout_risk_level", "stockout_risk"]

EXPLANATION_COLUMNS = ["sku_id", "week_start", "stockout_flag", "risk_reason", "inventory_status"]

REORDER_PLAN_COLUMNS = ["sku_id", "week_start", "target_inventory_level", "reorder_quantity",
                        "reorder_priority"]

EXCESS_COLUMNS = ["sku_id", "week_start", "excess_inventory_units", "excess_inventory_ratio"]

MARKDOWN_COLUMNS = ["sku_id", "week_start", "markdown_clear_score", "markdown_clear_priority",
                    "markdown_clear_reason", "markdown_discount_percent"]

DECISION_COLUMNS = ["sku_id", "week_start", "recommended_action", "final_inventory_decision"]


def inventory_position(df: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Available stock, lead-time demand, projected stock, gap to safety and weeks of cover.

    Expects ``forecast_weekly_demand`` (f) and the panel's stock columns.
    """
    f = F.col("forecast_weekly_demand")
    lt = clip(F.coalesce(F.col("lead_time_days"), F.lit(policy.default_lead_time_days)),
              1.0, 365.0)
    rp = F.coalesce(F.col("reorder_point"), F.lit(0.0))
    out = df.withColumns({
        "lead_time_days": lt,
        "reorder_point": rp,
        "on_hand_units": F.coalesce(F.col("on_hand_units"), F.lit(0.0)),
        "on_order_units": F.coalesce(F.col("on_order_units"), F.lit(0.0)),
    })
    safety = F.when(F.col("reorder_point") > 0, F.col("reorder_point")).otherwise(F.lit(0.0))
    if policy.recorded_safety:
        level = F.coalesce(F.col("safety_level"), F.col("reorder_point"))
        safety = F.when(level <= 0, 1.2 * F.col("reorder_point")).otherwise(level)
    out = out.withColumn("safety_level", safety)
    a = F.greatest(F.col("on_hand_units") + F.col("on_order_units"), F.lit(0.0))
    out = out.withColumn("available_inventory", a)
    out = out.withColumn("lead_time_demand", f * F.col("lead_time_days") / 7.0)
    out = out.withColumn("projected_inventory",
                         F.col("available_inventory") - F.col("lead_time_demand"))
    out = out.withColumn("risk_gap", F.col("projected_inventory") - F.col("safety_level"))
    return out.withColumn("inventory_coverage_weeks",
                          clip(F.col("available_inventory") / F.greatest(f, F.lit(0.01)),
                               0.0, 999.0))


def composite_risk(df: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Six pressures, the weighted 0-100 score and its bands."""
    f = F.col("forecast_weekly_demand")
    lt, rp, s = F.col("lead_time_days"), F.col("reorder_point"), F.col("safety_level")
    a, d, p = F.col("available_inventory"), F.col("lead_time_demand"), F.col("projected_inventory")
    c = F.col("inventory_coverage_weeks")
    p1 = F.when(d > 0, pct((d - a) / d)).otherwise(F.lit(0.0))
    p2 = pct((F.lit(policy.cover_target_weeks) - c) / policy.cover_target_weeks)
    p3 = F.when(s > 0, pct((s - p) / s)).otherwise(F.lit(0.0))
    p4 = F.when(a > 0, pct(f / a)).otherwise(F.lit(100.0))
    p5 = pct((lt - 7.0) / 30.0)
    p6 = F.when(rp > 0, pct((rp - a) / rp)).otherwise(F.lit(0.0))
    bonus = F.when(d > 0, F.least(F.greatest(-p, F.lit(0.0)) / d * 15.0, F.lit(15.0))) \
        .otherwise(F.lit(0.0))
    out = df.withColumns({
        "stockout_risk_score": p1, "_coverage_pressure": p2, "safety_gap_pressure": p3,
        "demand_pressure": p4, "lead_time_pressure": p5, "reorder_point_pressure": p6,
        "_bonus": bonus})
    raw = (0.30 * F.col("stockout_risk_score") + 0.20 * F.col("_coverage_pressure")
           + 0.15 * F.col("safety_gap_pressure") + 0.15 * F.col("demand_pressure")
           + 0.10 * F.col("lead_time_pressure") + 0.10 * F.col("reorder_point_pressure")
           + F.col("_bonus"))
    out = out.withColumn("risk_score", r2(clip(raw, 0.0, 100.0)))
    so_band = band(F.col("stockout_risk_score"), policy.high, policy.medium)
    return out.withColumns({
        "risk_level": band(F.col("risk_score"), policy.high, policy.medium),
        "stockout_risk_level": so_band, "stockout_risk": so_band,
    }).drop("_coverage_pressure", "_bonus")


def risk_explanation(df: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stockout flag, first-match risk reason and inventory status."""
    f, a = F.col("forecast_weekly_demand"), F.col("available_inventory")
    p, s, c = F.col("projected_inventory"), F.col("safety_level"), F.col("inventory_coverage_weeks")
    lt = F.col("lead_time_days")
    low_cover = c <= policy.cover_low_weeks
    flag = F.when((p <= 0) | low_cover, "YES").otherwise("NO")
    out = df.withColumn("stockout_flag", flag)
    reason = first_match([
        (F.col("stockout_flag") == "YES", "Potential stockout during lead time"),
        (low_cover, "Low inventory coverage"),
        (p < s, "Inventory below safety level"),
        (lt >= policy.high_lead_time_days, "High supplier lead time"),
        (f > a, "Demand is high relative to available inventory"),
    ], "Inventory position currently adequate")
    status = first_match([
        (p <= 0, "STOCKOUT RISK"),
        (low_cover, "LOW COVERAGE"),
        (p < s, "BELOW SAFETY LEVEL"),
        (c >= policy.cover_excess_weeks, "EXCESS INVENTORY"),
    ], "HEALTHY")
    return out.withColumns({"risk_reason": reason, "inventory_status": status})


def reorder_plan(df: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Target level, whole-unit order quantity and reorder priority."""
    t = F.col("lead_time_demand") + F.col("safety_level")
    out = df.withColumn("target_inventory_level", t)
    q = F.ceil(F.greatest(F.col("target_inventory_level") - F.col("available_inventory"),
                          F.lit(0.0))).cast("long")
    out = out.withColumn("reorder_quantity", q)
    r = F.col("risk_score")
    prio = F.when(F.col("reorder_quantity") > 0, first_match([
        (r >= policy.critical, "CRITICAL"), (r >= policy.high, "HIGH"),
        (r >= policy.medium, "MEDIUM"), (r >= policy.low, "LOW")], "NONE")).otherwise("NONE")
    return out.withColumn("reorder_priority", prio)


def excess_inventory(df: DataFrame) -> DataFrame:
    """Units and percent of stock above the target level."""
    t = F.col("target_inventory_level")
    out = df.withColumn("excess_inventory_units",
                        F.greatest(F.col("available_inventory") - t, F.lit(0.0)))
    ratio = F.when(t > 0, r2(clip(100.0 * F.col("excess_inventory_units") / t, 0.0, 100.0))) \
        .otherwise(F.lit(0.0))
    return out.withColumn("excess_inventory_ratio", ratio)


def markdown_plan(df: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Markdown score, priority, reason and discount for slow or excess stock."""
    f, a = F.col("forecast_weekly_demand"), F.col("available_inventory")
    c, r = F.col("inventory_coverage_weeks"), F.col("risk_score")
    x, xr = F.col("excess_inventory_units"), F.col("excess_inventory_ratio")
    slow = F.when(a > 0, clip(100.0 - f / a * 100.0, 0.0, 100.0)).otherwise(F.lit(0.0))
    raw = (0.40 * pct((c - policy.cover_target_weeks) / policy.cover_target_weeks)
           + 0.30 * xr + 0.20 * slow + 0.10 * (100.0 - r))
    m = F.when(r >= policy.high, F.lit(0.0)).otherwise(r2(clip(raw, 0.0, 100.0)))
    out = df.withColumn("markdown_clear_score", m)
    m = F.col("markdown_clear_score")
    high_level = F.col("risk_level") == "HIGH"
    prio = first_match([
        (high_level, "NONE"),
        (x > 0, first_match([(m >= policy.markdown_high, "HIGH"),
                             (m >= policy.markdown_medium, "MEDIUM"),
                             (m >= policy.medium, "LOW")], "NONE")),
    ], "NONE")
    reason = first_match([
        (high_level, "High risk inventory - do not markdown"),
        (c >= policy.cover_very_high_weeks, "Very high inventory coverage"),
        ((c >= policy.cover_excess_weeks) & (x > 0), "High coverage with excess inventory"),
        ((x > 0) & (f < a), "Inventory exceeds forecast demand"),
    ], "No significant markdown requirement")
    out = out.withColumns({"markdown_clear_priority": prio, "markdown_clear_reason": reason})
    mp = F.col("markdown_clear_priority")
    disc = first_match([(mp == "HIGH", 30), (mp == "MEDIUM", 20), (mp == "LOW", 10)], 0)
    return out.withColumn("markdown_discount_percent", disc.cast("int"))


def inventory_decision(df: DataFrame) -> DataFrame:
    """Recommended action and final decision from the two priorities; first match wins."""
    rp, mp = F.col("reorder_priority"), F.col("markdown_clear_priority")
    action = first_match([
        (rp.isin("CRITICAL", "HIGH"), "URGENT REORDER"),
        (rp == "MEDIUM", "MONITOR AND PLAN REORDER"),
        (rp == "LOW", "PLAN REORDER"),
        (mp == "HIGH", "PRIORITISE MARKDOWN / CLEARANCE"),
        (mp == "MEDIUM", "CONSIDER PROMOTIONAL PRICING"),
        (mp == "LOW", "CONSIDER MARKDOWN"),
    ], "NO IMMEDIATE ACTION")
    final = first_match([
        (rp == "CRITICAL", "URGENT REORDER"),
        (rp == "HIGH", "REORDER"),
        (rp == "MEDIUM", "PLAN REORDER"),
        (mp == "HIGH", "CLEAR INVENTORY"),
        (mp == "MEDIUM", "MARKDOWN"),
        (mp == "LOW", "CONSIDER MARKDOWN"),
    ], "HOLD / MONITOR")
    return df.withColumns({"recommended_action": action, "final_inventory_decision": final})


WEEKLY_RISK_COLUMNS = [
    "sku_id", "week_start", "product_name", "category", "weekly_units_sold",
    "forecast_weekly_demand", "on_hand_units", "on_order_units", "lead_time_days",
    "reorder_point", "safety_level", "available_inventory", "lead_time_demand",
    "projected_inventory", "risk_gap", "inventory_coverage_weeks", "stockout_risk_score",
    "safety_gap_pressure", "demand_pressure", "lead_time_pressure", "reorder_point_pressure",
    "risk_score", "risk_level", "stockout_risk_level", "stockout_risk", "stockout_flag",
    "risk_reason", "inventory_status", "target_inventory_level", "reorder_quantity",
    "reorder_priority", "excess_inventory_units", "excess_inventory_ratio",
    "markdown_clear_score", "markdown_clear_priority", "markdown_clear_reason",
    "markdown_discount_percent", "recommended_action", "final_inventory_decision"]


def score_weekly_risk(panel_with_forecast: DataFrame,
                      policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """The full composite model over panel rows carrying ``forecast_weekly_demand``."""
    x = inventory_position(panel_with_forecast, policy)
    x = composite_risk(x, policy)
    x = risk_explanation(x, policy)
    x = reorder_plan(x, policy)
    x = excess_inventory(x)
    x = markdown_plan(x, policy)
    x = inventory_decision(x)
    return x.select(*WEEKLY_RISK_COLUMNS)


# ---------------------------------------------------------------- tiered models

def stockout_tier(days):
    return first_match([(days <= 3, 1.0), (days <= 7, 0.75), (days <= 14, 0.40)], 0.10)


def overstock_tier(days, edges=(8.0, 6.0, 4.0)):
    return first_match([(days >= edges[0], 1.0), (days >= edges[1], 0.75),
                        (days >= edges[2], 0.40)], 0.10)


def tier_level(so, os):
    return first_match([((so >= 0.75) | (os >= 0.75), "HIGH"),
                        ((so >= 0.40) | (os >= 0.40), "MEDIUM")], "LOW")


def primary_risk(so, os):
    return first_match([(so > os, "STOCKOUT"), (os > so, "OVERSTOCK")], "BALANCED")


def tier_action(primary, level):
    return first_match([
        ((primary == "STOCKOUT") & (level == "HIGH"), "URGENTLY REPLENISH STOCK"),
        ((primary == "STOCKOUT") & (level == "MEDIUM"), "PLAN REPLENISHMENT"),
        ((primary == "OVERSTOCK") & (level == "HIGH"), "REDUCE INVENTORY / PROMOTE"),
        ((primary == "OVERSTOCK") & (level == "MEDIUM"), "MONITOR INVENTORY"),
    ], "NORMAL MONITORING")


SKU_RISK_COLUMNS = ["sku_id", "current_inventory", "average_daily_demand", "average_unit_price",
                    "days_of_supply", "stockout_risk_score", "overstock_risk_score",
                    "risk_level", "primary_risk", "recommended_action", "sales_at_risk",
                    "capital_locked"]


def sku_supply_risk(daily: DataFrame, overstock_days=(8.0, 6.0, 4.0)) -> DataFrame:
    """Per-SKU days of supply from sales history with tiered scores and money at risk.

    One grouped aggregation over the daily table (partial aggregation runs
    map-side); stock is the SKU's last row's on-hand count, null as 0. Row numbers,
    where the daily rows have them, spare Spark sorting all rows for it.
    """
    order = F.col("sku_row") if "sku_row" in daily.columns else F.struct(
        "date", "loaded_at", "units_sold", "unit_price", "revenue", "promotion")
    agg = daily.groupBy("sku_id").agg(
        F.max_by(F.coalesce(F.col("on_hand_units"), F.lit(0.0)), order).alias("_i"),
        F.avg("units_sold").alias("_d"),
        F.avg(F.coalesce(F.col("unit_price"), F.lit(0.0))).alias("_p"))
    i = F.greatest(F.col("_i"), F.lit(0.0))
    d = F.greatest(F.col("_d"), F.lit(0.0))
    price = F.greatest(F.col("_p"), F.lit(0.0))
    out = agg.select("sku_id", i.alias("current_inventory"), d.alias("average_daily_demand"),
                     price.alias("average_unit_price"))
    dos = F.when(F.col("average_daily_demand") == 0, F.lit(float("inf"))) \
        .otherwise(F.col("current_inventory") / F.col("average_daily_demand"))
    out = out.withColumn("days_of_supply", dos)
    out = out.withColumns({
        "stockout_risk_score": stockout_tier(F.col("days_of_supply")),
        "overstock_risk_score": overstock_tier(F.col("days_of_supply"), overstock_days)})
    so, os_ = F.col("stockout_risk_score"), F.col("overstock_risk_score")
    out = out.withColumns({"risk_level": tier_level(so, os_), "primary_risk": primary_risk(so, os_)})
    out = out.withColumn("recommended_action",
                         tier_action(F.col("primary_risk"), F.col("risk_level")))
    out = out.withColumns({
        "sales_at_risk": r2(F.col("average_daily_demand") * F.col("average_unit_price") * 7.0
                            * so),
        "capital_locked": r2(F.col("current_inventory") * F.col("average_unit_price"))})
    return out.select(*SKU_RISK_COLUMNS)


def decision_grid(sku_risk: DataFrame) -> DataFrame:
    """Four decision quadrants and their actions on top of the SKU supply risk."""
    so, os_ = F.col("stockout_risk_score"), F.col("overstock_risk_score")
    pr = F.col("primary_risk")
    rules = [
        ((pr == "OVERSTOCK") & (os_ >= 0.75), ("Markdown / Clear", "Run discount / clearance promotion")),
        ((pr == "STOCKOUT") & (so >= 0.75), ("Reorder Now", "Urgently replenish stock")),
        ((so >= 0.40) | (os_ >= 0.40), ("Watch / Volatile", "Monitor demand and inventory closely")),
    ]
    default = ("Healthy", "Maintain current inventory")
    quad = first_match([(c, v[0]) for c, v in rules], default[0])
    act = first_match([(c, v[1]) for c, v in rules], default[1])
    return sku_risk.withColumns({"decision_quadrant": quad, "decision_action": act})


HORIZON_OVERSTOCK_DAYS = (90.0, 60.0, 30.0)


def horizon_risk_scores(df: DataFrame) -> DataFrame:
    """Horizon risk from per-SKU forecast totals.

    Expects ``F_total`` (horizon demand), ``weeks`` (horizon length),
    ``lead_demand`` (demand over the first lead-time weeks), ``I`` and ``O``
    (on hand and on order, nulls 0) and ``price``.
    """
    d = F.col("F_total") / (7.0 * F.col("weeks"))
    dos = F.when(d == 0, F.lit(None).cast("double")).otherwise(F.col("I") / d)
    scored_days = F.coalesce(dos, F.lit(float("inf")))
    so = stockout_tier(scored_days)
    os_ = overstock_tier(scored_days, HORIZON_OVERSTOCK_DAYS)
    out = df.withColumns({"days_of_supply": dos, "stockout_risk_score": so,
                          "overstock_risk_score": os_})
    so, os_ = F.col("stockout_risk_score"), F.col("overstock_risk_score")
    out = out.withColumns({
        "risk_score": F.greatest(so, os_) * 100.0,
        "risk_level": tier_level(so, os_), "primary_risk": primary_risk(so, os_)})
    gap = F.greatest(F.col("lead_demand") - (F.col("I") + F.col("O")), F.lit(0.0))
    excess = F.greatest(F.col("I") - F.col("F_total"), F.lit(0.0))
    return out.withColumns({
        "days_of_supply": r2(F.col("days_of_supply")),
        "risk_score": r2(F.col("risk_score")),
        "lead_time_demand": r2(F.col("lead_demand")),
        "sales_at_risk": r2(gap * F.col("price")),
        "locked_capital": r2(excess * F.col("price")),
        "recommendation": tier_action(F.col("primary_risk"), F.col("risk_level"))})
