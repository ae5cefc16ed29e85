"""How often the daily jobs do their costly steps."""

from pyspark.sql import functions as F

from shelfcast.operators import clean, joins, risk, sequence


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_blocked_windows_read_their_rows_once(spark):
    rows = spark.createDataFrame([("a", i, float(i)) for i in range(1, 9)], "k string, pos long, v double")
    numbered = rows.withColumn("once", F.monotonically_increasing_id())
    out = sequence.blocked_window(numbered, "k", "pos", 2, lambda w: {"before": F.lag("v", 2).over(w)}, 3)
    assert plan(out).count("monotonically_increasing_id") == 1
    assert [r["before"] for r in out.orderBy("pos").collect()] == [None, None, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_product_texts_join_after_the_windows(spark):
    sales = spark.createDataFrame([("a", 1.0)], "sku_id string, units_sold double").selectExpr(
        "DATE'2024-01-01' date", "sku_id", "units_sold", "1D unit_price", "0 promotion", "1D revenue", "now() loaded_at")
    master = spark.sql("SELECT 'a' sku_id, 'Lamp' product_name, 'HOME' category, 3D list_price, 4D reorder_point")
    calendar = spark.sql("SELECT DATE'2024-01-01' date, 'Monday' day_name, 0 is_weekend, 1 is_holiday")
    stock = spark.sql("SELECT DATE'2023-12-30' date, 'a' sku_id, 5D on_hand_units, 0D on_order_units, "
                      "7D lead_time_days, CAST(NULL AS DOUBLE) reorder_point, 2D safety_level")
    daily = joins.build_daily_table(sales, master, calendar, stock)
    steps = plan(daily)
    assert "product_name" not in steps[steps.index("Window"):steps.rindex("Window")]
    row = daily.first()
    assert (row["product_name"], row["is_holiday"], row["on_hand_units"], row["reorder_point"]) == ("Lamp", 1, 5.0, 4.0)


def test_place_and_stock_come_from_one_scan_of_the_days(spark):
    sales = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 1.0), ("a", 4, 3.0), ("b", 2, 5.0)],
                                  "sku_id string, d int, units_sold double").selectExpr(
        "date_add(DATE'2024-01-01', d) date", "sku_id", "units_sold", "1D unit_price", "0 promotion",
        "1D revenue", "TIMESTAMP'2024-01-09 00:00:00' loaded_at")
    stock = spark.sql("SELECT date_add(DATE'2024-01-01', d) date, 'a' sku_id, 10D * d on_hand_units, 0D on_order_units, "
                      "7D lead_time_days, 4D reorder_point, 2D safety_level FROM VALUES (0), (3), (5) t(d)")
    got = joins.with_place_and_stock(sales, stock)
    assert plan(got).count("Aggregate [") == 1
    rows = {(r["sku_id"], r["sku_row"], r["units_sold"], r["on_hand_units"]) for r in got.collect()}
    assert rows == {("a", 1, 1.0, 0.0), ("a", 2, 2.0, 0.0), ("a", 3, 3.0, 30.0), ("b", 1, 5.0, None)}


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


SALES = ("sku_id string, date date, loaded_at timestamp, units_sold double, unit_price double, revenue double, "
         "promotion int, on_hand_units double")


def test_sales_are_dealt_out_before_equal_rows_are_sought(spark):
    found = clean.distinct_sales(spark.createDataFrame([("a", None, None, 1.0, 1.0, 1.0, 0, 1.0)] * 2, SALES))
    steps = physical(found)
    assert steps.count("Exchange") == 1 and steps.index("Exchange") > steps.rindex("HashAggregate")
    assert found.count() == 1


def test_supply_risk_of_numbered_rows_needs_no_sort(spark):
    rows = spark.createDataFrame([("a", None, None, 1.0, 1.0, 1.0, 0, 9.0), ("a", None, None, 1.0, 1.0, 1.0, 0, 5.0)], SALES)
    found = risk.sku_supply_risk(rows.withColumn("sku_row", F.col("on_hand_units").cast("long")))
    assert "Sort" not in physical(found)
    assert found.first()["current_inventory"] == 9.0
