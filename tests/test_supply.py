"""Supply jobs on hand-made rows: schedules, alerts over restarts, repairs, daily scores."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfcast.operators import alerts, new_products, repair, replenishment

MONDAY = dt.date(2025, 3, 3)


def week(n):
    return MONDAY + dt.timedelta(days=7 * n)


def forecast_log(spark, rows):
    return spark.createDataFrame(rows, "sku_id string, run_id long, issued_at timestamp, forecast_week int, "
                                       "week_start_date date, predicted_demand double, "
                                       "on_hand_units double, on_order_units double")


def test_each_week_opens_with_what_the_last_one_left(spark):
    issued = dt.datetime(2025, 3, 3)
    rows = [("a", 2, issued, i + 1, week(i), 10.0, 12.0, 3.0) for i in range(3)]
    rows += [("a", 1, issued, 1, week(0), 99.0, 0.0, 0.0)]  # an earlier run
    rows += [("b", 1, issued, 1, week(0), 2.5, -5.0, None)]  # not in the safety table
    safety = spark.createDataFrame([("a", 8.5, 7.254)], "sku_id string, lead_time_days double, safety_stock double")
    got = replenishment.replenishment_schedule(forecast_log(spark, rows), safety).orderBy("sku_id", "forecast_week").collect()
    brief = [(r["sku_id"], r["run_id"], r["opening_stock"], r["order_units"], r["closing_stock"], r["in_time"]) for r in got]
    assert brief == [("a", 2, 15.0, 3, 8.0, False), ("a", 2, 8.0, 10, 8.0, False),
                     ("a", 2, 8.0, 10, 8.0, True), ("b", 1, 0.0, 3, 0.5, False)]
    assert [r["order_by"] for r in got] == [week(i) - dt.timedelta(days=9) for i in range(3)] + [week(-2)]


def test_safety_stock_follows_deviation_and_lead_time(spark):
    panel = [("steady", week(i), 7.3) for i in range(9)] + [("once", week(0), 5.0)]
    panel += [(s, week(i), y) for s in ("near", "far") for i, y in ((0, 4.0), (3, 8.0))]
    panel = spark.createDataFrame(panel, "sku_id string, week_start date, weekly_units_sold double")
    counts = [("near", week(0), 7.0), ("far", week(0), 3.0), ("far", week(1), 28.0), ("far", week(2), 0.0)]
    counts = spark.createDataFrame(counts, "sku_id string, date date, lead_time_days double")
    got = {r["sku_id"]: r for r in replenishment.safety_stock(panel, counts).collect()}
    assert got["steady"]["safety_stock"] == 0 and got["once"]["safety_stock"] is None
    near, far = got["near"], got["far"]
    assert (near["weeks"], near["mean_weekly_demand"]) == (4, 3.0)
    assert near["demand_std"] == pytest.approx((44 / 3) ** 0.5)  # of 4, 0, 0 and 8
    assert far["safety_stock"] == pytest.approx(2 * near["safety_stock"])


def test_a_window_is_the_lead_time_after_the_week(spark):
    risk = [("a", week(0), "HIGH", "YES", 3.5), ("b", week(0), "HIGH", "YES", 7.0), ("c", week(0), "LOW", "NO", 7.0)]
    risk = spark.createDataFrame(risk, "sku_id string, week_start date, risk_level string, stockout_flag string, lead_time_days double")
    day = lambda n: week(1) + dt.timedelta(days=n)
    counts = [("a", day(-1), 0.0), ("a", day(3), 5.0), ("a", day(4), 0.0), ("b", day(0), 1.0), ("b", day(6), 0.0), ("c", day(7), 0.0)]
    counts = spark.createDataFrame(counts, "sku_id string, date date, on_hand_units double")
    got = sorted(tuple(r) for r in alerts.risk_alert_hits(risk, counts).collect())
    assert got == [("HIGH", "YES", 2, 2, 1, 50.0), ("LOW", "NO", 1, 0, 0, None)]


def test_repairs_rebuild_one_amount_and_then_rest(spark):
    loaded = dt.datetime(2025, 1, 2)
    amounts = [(None, 2.0, 9.9), (4.0, None, 10.0), (4.0, -1.0, 10.0), (3.0, 2.0, None), (-3.0, 2.0, None),
               (500.0, 2.0, 10.0), (5.0, 2.0, 10.0), (None, None, 10.0), (float("nan"), 2.0, 8.0)]
    schema = "date string, sku_id string, units_sold double, unit_price double, revenue double, promotion int, loaded_at timestamp"
    raw = spark.createDataFrame([("2025-01-01", str(i), *a, 0, loaded) for i, a in enumerate(amounts)] * 2, schema)
    once = repair.repair_sales_amounts(raw)
    got = {int(r["sku_id"]): (r["units_sold"], r["unit_price"], r["revenue"], r["repair"]) for r in once.collect()}
    assert [got[i] for i in range(9)] == [
        (5.0, 2.0, 9.9, "units"), (4.0, 2.5, 10.0, "price"), (4.0, 2.5, 10.0, "price"), (3.0, 2.0, 6.0, "revenue"),
        (-3.0, 2.0, -6.0, "revenue"), (5.0, 2.0, 10.0, "keying"), (5.0, 2.0, 10.0, "none"),
        (None, None, 10.0, "none"), (4.0, 2.0, 8.0, "units")]
    again = repair.repair_sales_amounts(once.drop("repair"))
    assert {r[0] for r in again.select("repair").distinct().collect()} == {"none"}


def test_level_follows_the_category_a_year_before(spark):
    old = [("old", week(i), "C", 10.0 if i < 50 else 30.0) for i in range(60)]
    new = [("new", week(i), "C", 4.0) for i in range(97, 102)]  # a year before its last week is week 49
    panel = spark.createDataFrame(old + new, "sku_id string, week_start date, category string, weekly_units_sold double")
    got = new_products.short_history_forecast(panel).orderBy("forecast_week").collect()
    assert [(r["history_weeks"], r["predicted_demand"], r["upper_bound_80"]) for r in got] == [(5, 12.0, 14.4)] * 6
