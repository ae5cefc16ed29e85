"""Risk models against plain-Python statements of the rules, on rows built here.

Rows include the edges: no stock, no forecast, missing lead time and reorder
point, and values on and beside each threshold.
"""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shelfcast.operators import risk, whatif


def pct(x):
    return min(max(x * 100.0, 0.0), 100.0)


def r2(x):
    return float(np.round(x, 2))


def band(x):
    return "HIGH" if x >= 70 else "MEDIUM" if x >= 40 else "LOW"


def composite(f, oh, oo, lt, rp):
    lt = min(max(14.0 if lt is None else lt, 1.0), 365.0)
    rp = 0.0 if rp is None else rp
    s = rp if rp > 0 else 0.0
    a = max((oh or 0.0) + (oo or 0.0), 0.0)
    d = f * lt / 7.0
    p = a - d
    c = min(max(a / max(f, 0.01), 0.0), 999.0)
    p1 = pct((d - a) / d) if d > 0 else 0.0
    p2 = pct((8 - c) / 8)
    p3 = pct((s - p) / s) if s > 0 else 0.0
    p4 = pct(f / a) if a > 0 else 100.0
    p5 = pct((lt - 7) / 30)
    p6 = pct((rp - a) / rp) if rp > 0 else 0.0
    bonus = min(max(-p, 0.0) / d * 15, 15.0) if d > 0 else 0.0
    score = r2(min(max(0.30 * p1 + 0.20 * p2 + 0.15 * p3 + 0.15 * p4 + 0.10 * p5 + 0.10 * p6
                       + bonus, 0.0), 100.0))
    t = d + s
    q = math.ceil(max(t - a, 0.0))
    prio = ("NONE" if q == 0 else "CRITICAL" if score >= 80 else "HIGH" if score >= 70
            else "MEDIUM" if score >= 40 else "LOW" if score >= 25 else "NONE")
    x = max(a - t, 0.0)
    xr = r2(pct(x / t)) if t > 0 else 0.0
    flag = "YES" if (p <= 0 or c <= 4) else "NO"
    slow = min(max(100 - f / a * 100, 0.0), 100.0) if a > 0 else 0.0
    m = 0.0 if score >= 70 else r2(min(max(0.40 * pct((c - 8) / 8) + 0.30 * xr + 0.20 * slow
                                           + 0.10 * (100 - score), 0.0), 100.0))
    mprio = ("NONE" if band(score) == "HIGH" else
             ("HIGH" if m >= 70 else "MEDIUM" if m >= 50 else "LOW" if m >= 40 else "NONE")
             if x > 0 else "NONE")
    return dict(available_inventory=a, lead_time_demand=d, projected_inventory=p,
                inventory_coverage_weeks=c, stockout_risk_score=p1, risk_score=score,
                risk_level=band(score), reorder_quantity=q, reorder_priority=prio,
                excess_inventory_units=x, excess_inventory_ratio=xr, stockout_flag=flag,
                markdown_clear_score=m, markdown_clear_priority=mprio)


def test_composite_model_matches_rules(spark):
    rnd = random.Random(5)
    rows = [(f"s{i}", float(rnd.choice([0, 1, 3, 7.5, 20, 80])),
             rnd.choice([None, 0.0, 5.0, 40.0, 300.0]), rnd.choice([None, 0.0, 12.0]),
             rnd.choice([None, 0.0, 7.0, 14.0, 21.0, 37.0, 400.0]),
             rnd.choice([None, 0.0, 30.0, 100.0])) for i in range(300)]
    rows += [("edge1", 0.0, 0.0, 0.0, None, None), ("edge2", 10.0, 20.0, 0.0, 14.0, 20.0)]
    df = spark.createDataFrame(
        rows, "sku_id string, forecast_weekly_demand double, on_hand_units double, "
              "on_order_units double, lead_time_days double, reorder_point double") \
        .withColumn("week_start", F.current_date()) \
        .withColumns({"product_name": F.lit("p"), "category": F.lit("c"),
                      "weekly_units_sold": F.lit(1.0)})
    got = {r["sku_id"]: r.asDict() for r in risk.score_weekly_risk(df).collect()}
    for sku, f, oh, oo, lt, rp in rows:
        want = composite(f, oh, oo, lt, rp)
        for k, v in want.items():
            g = got[sku][k]
            if isinstance(v, float):
                assert math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-9), (sku, k, g, v)
            else:
                assert g == v, (sku, k, g, v)
        assert not (got[sku]["reorder_quantity"] > 0 and got[sku]["excess_inventory_units"] > 0)


def test_supply_risk_tiers_and_grid(spark):
    days = [0.0, 3.0, 3.5, 6.0, 7.0, 8.0, 14.0, 15.0]
    rows = []
    for i, dos in enumerate(days):
        rows.append((f"s{i}", 1, 1.0, 10.0, dos))
    df = spark.createDataFrame(rows, "sku_id string, d int, units_sold double, unit_price double, "
                                     "on_hand_units double") \
        .selectExpr("sku_id", "date_add(date'2024-01-01', d) as date", "units_sold",
                    "unit_price", "on_hand_units", "current_timestamp() as loaded_at",
                    "0.0 as revenue", "0 as promotion")
    out = {r["sku_id"]: r for r in risk.decision_grid(risk.sku_supply_risk(df)).collect()}
    for i, dos in enumerate(days):
        r = out[f"s{i}"]
        so = 1.0 if dos <= 3 else 0.75 if dos <= 7 else 0.40 if dos <= 14 else 0.10
        os_ = 1.0 if dos >= 8 else 0.75 if dos >= 6 else 0.40 if dos >= 4 else 0.10
        assert (r["stockout_risk_score"], r["overstock_risk_score"]) == (so, os_)
        assert r["risk_level"] == "HIGH"
        prim = "STOCKOUT" if so > os_ else "OVERSTOCK" if os_ > so else "BALANCED"
        assert r["primary_risk"] == prim
        quad = ("Markdown / Clear" if prim == "OVERSTOCK" and os_ >= 0.75 else
                "Reorder Now" if prim == "STOCKOUT" and so >= 0.75 else
                "Watch / Volatile" if so >= 0.4 or os_ >= 0.4 else "Healthy")
        assert r["decision_quadrant"] == quad


def test_spread_forecast_edges(spark):
    rows = [(1, 80.0, None, None, None, None, None, None, None, None),      # no weeks: even
            (2, 80.0, 5.0, None, None, None, None, None, None, None),       # one week: even
            (3, None, 5.0, None, 7.0, None, None, None, None, None),        # gaps: compacted
            (4, -3.0, -1.0, 2.0, None, None, None, None, None, None),       # negatives to 0
            (5, 10.0, *[float(i) for i in range(1, 9)])]                    # full
    cols = ", ".join(f"week_{i}_forecast double" for i in range(1, 9))
    df = spark.createDataFrame(rows, f"position_id int, forecast_units double, {cols}")
    got = {}
    for r in whatif.spread_forecast(df).collect():
        got.setdefault(r["position_id"], []).append((r["week"], r["forecast"]))
    vals = {k: [v for _, v in sorted(x)] for k, x in got.items()}
    assert vals[1] == [10.0] * 8
    assert vals[2] == [10.0] * 8
    assert vals[3] == [5.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0]
    assert vals[4] == [0.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0]
    assert vals[5] == [float(i) for i in range(1, 9)]
