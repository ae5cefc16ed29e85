"""The week's last values follow the row numbers that the daily table already holds."""

from shelfcast.operators import weekly


def test_numbered_rows_are_ordered_by_their_number(spark):
    given = ", ".join(f"{c} string" for c in weekly.PANEL_CARRIED)
    schema = f"sku_id string, week_start string, units_sold double, sku_row long, {given}"
    rest = [None] * (len(weekly.PANEL_CARRIED) - 1)
    rows = [("a", "w", 1.0, 2, "new", *rest), ("a", "w", 2.0, 1, "old", *rest), ("a", "w", 4.0, 3, None, *rest)]
    row = weekly.build_weekly_panel(spark.createDataFrame(rows, schema)).first()
    assert (row["weekly_units_sold"], row[weekly.PANEL_CARRIED[0]], row["promotion"]) == (7.0, "new", None)


def test_each_column_keeps_its_own_last_value_and_rows_are_hashed(spark):
    texts = ("product_name", "category")
    given = ", ".join(f"{c} {'string' if c in texts else 'double'}" for c in weekly.PANEL_CARRIED)
    schema = f"sku_id string, week_start string, units_sold double, sku_row long, {given}, safety_level double"

    def row(place, units, **known):
        return ("a", "w", units, place, *[known.get(c) for c in [*weekly.PANEL_CARRIED, "safety_level"]])

    rows = [row(1, 1.0, product_name="old", category="BATH", list_price=5.0, safety_level=1.0),
            row(2, 2.0, product_name="new", on_hand_units=7.0, list_price=6.0),
            row(3, 4.0, product_name="old", on_hand_units=3.0), row(4, 8.0, safety_level=2.0)]
    panel = weekly.build_weekly_panel(spark.createDataFrame(rows, schema))
    got = panel.first().asDict()
    assert {c: v for c, v in got.items() if v is not None} == {
        "sku_id": "a", "week_start": "w", "weekly_units_sold": 15.0, "product_name": "old", "category": "BATH",
        "list_price": 6.0, "on_hand_units": 3.0, "safety_level": 2.0}
    steps = panel._jdf.queryExecution().sparkPlan().toString()
    assert [s for s in steps.splitlines() if "Aggregate" in s][-1].lstrip(" +-:").startswith("HashAggregate")
