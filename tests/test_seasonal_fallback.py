"""The fallback forecast of SKUs without a week a year earlier, through to the order quantity."""

import datetime as dt

from shelfcast.operators import forecast, whatif


def test_own_demand_where_last_year_is_missing(spark):
    week = dt.date(2024, 6, 3)
    before = week - dt.timedelta(days=364)
    rows = [("new", week, 40.0), ("old", before, 7.0), ("old", week, 50.0), ("returned", before, -3.0), ("returned", week, 9.0)]
    panel = spark.createDataFrame(rows, "sku_id string, week_start date, weekly_units_sold double")
    got = {(r.sku_id, r.week_start): r.forecast_weekly_demand for r in forecast.seasonal_naive_fallback(panel).collect()}
    assert got == {("new", week): 40.0, ("old", before): 7.0, ("old", week): 7.0, ("returned", before): -3.0, ("returned", week): 0.0}


def test_every_position_meets_every_scenario_of_a_long_list(spark):
    positions = spark.createDataFrame(
        [("p1", 100.0, 10.0, 0.0, 2.0, 1.0), ("p2", 80.0, 500.0, 0.0, 2.0, 1.0)],
        "position_id string, forecast_units double, on_hand_units double, on_order_units double, selling_price double, unit_cost double",
    )
    scenarios = spark.range(10_500).selectExpr("id as scenario_id", "2 as lead_time_weeks", "8 as forward_window_weeks", "cast(0 as double) as safety_stock")
    got = whatif.whatif_scenario_risk(positions, scenarios)
    assert got.select("position_id", "scenario_id").distinct().count() == 21_000
