"""What-if scenarios, horizon risk and the leaderboard against plain-Python rules."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shelfcast.operators import evaluation, whatif
from shelfcast.operators.risk import horizon_risk_scores


def pct(x):
    return min(max(100.0 * x, 0.0), 100.0)


def weeks_of(total, vals):
    present = [v for v in vals if v is not None]
    if len(present) >= 2:
        w = present + [present[-1]] * (8 - len(present))
    else:
        w = [max(total or 0.0, 0.0) / 8.0] * 8
    return [max(v, 0.0) for v in w[:8]]


def test_scenario_risk_matches_rules(spark):
    rnd = random.Random(9)
    positions = []
    for i in range(120):
        k = rnd.choice([0, 1, 2, 5, 8])
        vals = [float(rnd.randint(-5, 60)) for _ in range(k)] + [None] * (8 - k)
        positions.append((i, rnd.choice([None, 0.0, 50.0, 300.0]),
                          rnd.choice([None, -5.0, 0.0, 40.0, 500.0]), rnd.choice([None, 0.0, 30.0]),
                          rnd.choice([None, 10.0]), rnd.choice([None, 6.0]), *vals))
    cols = ", ".join(f"week_{i}_forecast double" for i in range(1, 9))
    pos = spark.createDataFrame(positions, "position_id long, forecast_units double, "
                                           "on_hand_units double, on_order_units double, "
                                           f"selling_price double, unit_cost double, {cols}")
    scen = [(1, "a", 2, 4, 0.0), (2, "b", 1, 2, None), (3, "c", 8, 8, 50.0)]
    sc = spark.createDataFrame(scen, "scenario_id int, scenario_name string, lead_time_weeks int, "
                                     "forward_window_weeks int, safety_stock double")
    got = {(r["position_id"], r["scenario_id"]): r
           for r in whatif.whatif_scenario_risk(pos, sc).collect()}
    assert len(got) == len(positions) * len(scen)
    for p in positions:
        pid, f, oh, oo, price, cost, *vals = p
        w = weeks_of(f, vals)
        oh, oo, price = oh or 0.0, oo or 0.0, price or 0.0
        cost = 0.7 * price if cost is None else cost
        for sid, _, lt, fw, safety in scen:
            d, win = sum(w[:lt]), sum(w[:fw])
            short = max(d + (safety or 0.0) - (oh + oo), 0.0)
            over = max(oh - win, 0.0)
            so, os_ = pct(short / max(d, 1.0)), pct(over / max(win, 1.0))
            score = max(so, os_)
            level = "HIGH" if score >= 70 else "MEDIUM" if score >= 40 else "LOW"
            if so >= 70 and os_ < 70:
                dec, units = "REORDER NOW", short
            elif os_ >= 70 and so < 70:
                dec, units = "MARKDOWN / CLEAR", over
            elif so >= 70 and os_ >= 70:
                dec, units = "WATCH / VOLATILE", 0.0
            elif level == "MEDIUM":
                dec, units = "MONITOR", 0.0
            else:
                dec, units = "HEALTHY", 0.0
            r = got[(pid, sid)]
            assert r["decision"] == dec and r["risk_level"] == level
            for k, v in (("lead_time_demand", d), ("window_demand", win), ("risk_score", score),
                         ("priority_units", units),
                         ("value_at_stake", max(short * price, over * cost))):
                assert math.isclose(r[k], v, rel_tol=1e-9, abs_tol=1e-9), (pid, sid, k)


def test_horizon_risk_scores(spark):
    rows = [("z", 0.0, 6, 10.0, 0.0, 0.0, 5.0),         # no demand: infinite days
            ("a", 70.0, 7, 5.0, 1.0, 10.0, 2.0),
            ("b", 14.0, 7, 1000.0, 0.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "sku_id string, F_total double, weeks int, I double, "
                                     "O double, lead_demand double, price double")
    out = {r["sku_id"]: r for r in horizon_risk_scores(df).collect()}
    assert out["z"]["days_of_supply"] is None
    assert out["z"]["overstock_risk_score"] == 1.0 and out["z"]["stockout_risk_score"] == 0.1
    a = out["a"]
    assert a["days_of_supply"] == 3.5 and a["stockout_risk_score"] == 0.75
    assert a["primary_risk"] == "STOCKOUT" and a["recommendation"] == "URGENTLY REPLENISH STOCK"
    assert a["sales_at_risk"] == float(np.round(max(10.0 - 6.0, 0) * 2.0, 2))
    b = out["b"]
    assert b["days_of_supply"] == 3500.0 and b["primary_risk"] == "OVERSTOCK"
    assert b["locked_capital"] == float(np.round((1000.0 - 14.0) * 3.0, 2))
    assert b["risk_score"] == 100.0


@pytest.mark.parametrize("scores,champion", [
    ({"seasonal_naive": 10.0, "gbt_shallow": 9.0, "gbt_deep": 9.0}, "gbt_shallow"),
    ({"seasonal_naive": 10.0, "gbt_shallow": 9.5, "gbt_deep": 9.0}, "gbt_deep"),
    ({"seasonal_naive": 10.0, "gbt_shallow": 10.0, "gbt_deep": 11.0}, "seasonal_naive"),
    ({"seasonal_naive": 10.0, "gbt_shallow": None, "gbt_deep": 12.0}, "seasonal_naive"),
])
def test_leaderboard_champion(spark, scores, champion):
    df = spark.createDataFrame(list(scores.items()), "model_name string, cv_wape double")
    rows = {r["model_name"]: r for r in evaluation.leaderboard(df).collect()}
    assert [m for m, r in rows.items() if r["is_champion"]] == [champion]
    ranked = sorted(rows.values(), key=lambda r: r["rank"])
    keyed = sorted(scores.items(), key=lambda kv: (kv[1] is None, kv[1] or 0, kv[0]))
    assert [r["model_name"] for r in ranked] == [k for k, _ in keyed]
