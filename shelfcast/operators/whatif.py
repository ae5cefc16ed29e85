"""What-if screening of uploaded stock positions against planning scenarios.

Positions carry a total forecast and optionally per-week values; each is
spread over eight weeks as an array column, so lead-time and window demand
are array sums on the row and never need a per-week table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.expr import (
    band,
    blank_to_null,
    clip,
    first_match,
    nan_to_null,
    pct,
    rank_of,
    round_half_even as r2,
    strip,
)
from shelfcast.operators.rankings import global_rank

SPREAD_WEEKS = 8
WEEK_COLUMNS = [f"week_{i}_forecast" for i in range(1, SPREAD_WEEKS + 1)]
SCENARIOS_PER_LIST = 1000

SCREENING_COLUMNS = ["position_id", "sku_id", "category", "forecast_units", "stockout_pct",
                     "overstock_pct", "risk_score", "risk_level"]


def _z(c: str):
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def total_forecast(df: DataFrame):
    return F.greatest(_z("forecast_units"), F.lit(0.0))


def weekly_forecast_array(df: DataFrame):
    """Eight weekly values: the row's own non-null week values padded with the last one,
    when it has at least two; else the total spread evenly. Negatives become 0."""
    present = [c for c in WEEK_COLUMNS if c in df.columns]
    arr = F.array(*[nan_to_null(c) for c in present]) if present else F.array().cast("array<double>")
    vals = F.filter(arr, lambda x: x.isNotNull())
    n = F.size(vals)
    padded = F.concat(vals, F.array_repeat(F.element_at(vals, -1), F.lit(SPREAD_WEEKS) - n))
    even = F.array_repeat(total_forecast(df) / float(SPREAD_WEEKS), SPREAD_WEEKS)
    weeks = F.when(n >= 2, F.slice(padded, 1, SPREAD_WEEKS)).otherwise(even)
    return F.transform(weeks, lambda x: F.greatest(x, F.lit(0.0)))


def spread_forecast(positions: DataFrame) -> DataFrame:
    return positions.select("position_id", F.posexplode(weekly_forecast_array(positions))
                            .alias("week", "forecast")) \
        .select("position_id", (F.col("week") + 1).cast("int").alias("week"), "forecast")


def whatif_screening(positions: DataFrame, high: float = 70.0, medium: float = 40.0) -> DataFrame:
    """Shortage and excess as a percent of forecast, a 0-100 score and a level."""
    f = total_forecast(positions)
    oh, oo = _z("on_hand_units"), _z("on_order_units")
    den = F.greatest(F.col("forecast_units"), F.lit(1.0))
    out = positions.withColumn("forecast_units", f)
    out = out.withColumns({
        "stockout_pct": F.greatest(F.col("forecast_units") - (oh + oo), F.lit(0.0)) / den * 100.0,
        "overstock_pct": F.greatest(oh - F.col("forecast_units"), F.lit(0.0)) / den * 100.0})
    own = nan_to_null("risk_score") if "risk_score" in positions.columns else F.lit(None)
    score = F.coalesce(own, F.greatest(F.col("stockout_pct"), F.col("overstock_pct")))
    out = out.withColumn("risk_score", clip(score.cast("double"), 0.0, 100.0))
    out = out.withColumn("risk_level", band(F.col("risk_score"), high, medium))
    return out.select(*SCREENING_COLUMNS)


SCENARIO_COLUMNS = ["position_id", "scenario_id", "lead_time_demand", "window_demand",
                    "shortage_units", "excess_units", "stockout_score", "overstock_score",
                    "risk_score", "risk_level", "decision", "priority_units", "value_at_stake"]


def _sum_first(arr, n):
    return F.aggregate(F.slice(arr, 1, n), F.lit(0.0), lambda a, x: a + x)


def whatif_scenario_risk(positions: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every position under every scenario: gaps, scores, decision and value at stake.

    Scenarios are gathered into lists of bounded length, and each position meets
    every list by an equi-join: Spark broadcasts a short table of lists and
    deals out a long one.
    """
    lists = -(-scenarios.count() // SCENARIOS_PER_LIST)
    scenario = F.struct(
        F.col("scenario_id").cast("int").alias("scenario_id"),
        F.col("lead_time_weeks").cast("int").alias("_lt"),
        F.col("forward_window_weeks").cast("int").alias("_fw"),
        F.coalesce(nan_to_null("safety_stock"), F.lit(0.0)).cast("double").alias("_safety"))
    which = F.pmod(F.xxhash64("scenario_id"), F.lit(max(1, lists)))
    grid = scenarios.groupBy(which.alias("_list")).agg(F.collect_list(scenario).alias("_grid"))
    price = _z("selling_price")
    pos = positions.select(
        "position_id", weekly_forecast_array(positions).alias("_weeks"),
        _z("on_hand_units").alias("_oh"), _z("on_order_units").alias("_oo"),
        price.alias("_price"),
        F.coalesce(nan_to_null("unit_cost"), price * 0.7).alias("_cost"))
    x = (pos.withColumn("_list", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, lists) - 1).cast("long"))))
         .join(grid, "_list").drop("_list")
         .withColumn("_s", F.explode("_grid")).drop("_grid").select("*", "_s.*").drop("_s"))
    x = x.withColumns({"lead_time_demand": _sum_first(F.col("_weeks"), F.col("_lt")),
                       "window_demand": _sum_first(F.col("_weeks"), F.col("_fw"))})
    d, w = F.col("lead_time_demand"), F.col("window_demand")
    x = x.withColumns({
        "shortage_units": F.greatest(d + F.col("_safety") - (F.col("_oh") + F.col("_oo")),
                                     F.lit(0.0)),
        "excess_units": F.greatest(F.col("_oh") - w, F.lit(0.0))})
    x = x.withColumns({
        "stockout_score": pct(F.col("shortage_units") / F.greatest(d, F.lit(1.0))),
        "overstock_score": pct(F.col("excess_units") / F.greatest(w, F.lit(1.0)))})
    so, os_ = F.col("stockout_score"), F.col("overstock_score")
    x = x.withColumn("risk_score", F.greatest(so, os_))
    x = x.withColumn("risk_level", band(F.col("risk_score")))
    rules = [((so >= 70) & (os_ < 70), "REORDER NOW", F.col("shortage_units")),
             ((os_ >= 70) & (so < 70), "MARKDOWN / CLEAR", F.col("excess_units")),
             ((so >= 70) & (os_ >= 70), "WATCH / VOLATILE", F.lit(0.0)),
             (F.col("risk_level") == "MEDIUM", "MONITOR", F.lit(0.0))]
    x = x.withColumns({
        "decision": first_match([(c, d_) for c, d_, _ in rules], "HEALTHY"),
        "priority_units": first_match([(c, u) for c, _, u in rules], F.lit(0.0)),
        "value_at_stake": F.greatest(F.col("shortage_units") * F.col("_price"),
                                     F.col("excess_units") * F.col("_cost"))})
    return x.select(*SCENARIO_COLUMNS)


FINANCIAL_COLUMNS = ["position_id", "expected_revenue", "revenue_at_risk", "capital_locked",
                     "inventory_ratio"]


def financial_exposure(positions: DataFrame) -> DataFrame:
    f, inv = _z("forecast_units"), _z("on_hand_units")
    price, cost = _z("selling_price"), _z("unit_cost")
    return positions.select(
        "position_id", (f * price).alias("expected_revenue"),
        (F.greatest(f - inv, F.lit(0.0)) * price).alias("revenue_at_risk"),
        (F.greatest(inv - f, F.lit(0.0)) * cost).alias("capital_locked"),
        F.when(f > 0, r2(inv / f * 100.0)).otherwise(F.lit(0.0)).alias("inventory_ratio"))


def portfolio_kpis(positions: DataFrame) -> DataFrame:
    """One row of dashboard totals; zeros on an empty upload."""
    f, inv = _z("forecast_units"), _z("on_hand_units")
    price, cost = _z("selling_price"), _z("unit_cost")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0.0))

    return positions.agg(
        F.count(F.lit(1)).alias("total_products"),
        total(f).cast("long").alias("forecast_units"),
        total(inv).cast("long").alias("inventory"),
        total(f * price).alias("expected_revenue"),
        total(F.greatest(inv - f, F.lit(0.0)) * cost).alias("capital_locked"),
        total(F.greatest(f - inv, F.lit(0.0)) * price).alias("revenue_at_risk"),
        F.count(F.when(f > inv, 1)).alias("stockout"),
        F.count(F.when(inv > f, 1)).alias("overstock"))


def filter_risk_band(screened: DataFrame, band_name: str = "ALL") -> DataFrame:
    b = (band_name or "ALL").strip().upper()
    s = F.coalesce(F.col("risk_score"), F.lit(0.0))
    cond = {"ALL": F.lit(True), "HIGH": s >= 70, "MEDIUM": (s >= 40) & (s < 70),
            "LOW": s < 40}.get(b)
    if cond is None:
        raise ValueError(f"unknown risk band {band_name!r}")
    return screened.where(cond)


def filter_by_dimensions(screened: DataFrame, category: str = "ALL", sku_id: str = "ALL",
                         risk_level: str = "ALL") -> DataFrame:
    out = screened
    for col, val in (("category", category), ("sku_id", sku_id), ("risk_level", risk_level)):
        v = (val or "ALL").strip().upper()
        if v != "ALL":
            out = out.where(F.upper(strip(col)) == F.lit(v))
    return out


def facet_values(screened: DataFrame) -> DataFrame:
    """Distinct non-blank filter values per facet, in text (or severity) order."""
    parts = None
    for facet, expr in (("category", F.upper(blank_to_null("category"))),
                        ("sku_id", blank_to_null("sku_id")),
                        ("risk_level", blank_to_null("risk_level"))):
        p = screened.select(F.lit(facet).alias("facet"), expr.alias("value")) \
            .where(F.col("value").isNotNull()).distinct()
        parts = p if parts is None else parts.unionByName(p)
    order = F.when(F.col("facet") == "risk_level",
                   rank_of(F.col("value"), ("HIGH", "MEDIUM", "LOW")))
    ranked = global_rank(parts, [F.col("facet"), order.asc_nulls_last(), F.col("value")], "_rank")
    first = ranked.groupBy("facet").agg(F.min("_rank").alias("_first"))
    return ranked.join(F.broadcast(first), "facet").select(
        "facet", "value", (F.col("_rank") - F.col("_first") + 1).cast("int").alias("position"))
