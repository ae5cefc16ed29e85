"""Dates of the sales extract are read once for each different text."""

from shelfcast.operators import clean


def test_dates_are_parsed_after_equal_texts_are_grouped(spark):
    schema = ("date string, sku_id string, units_sold double, unit_price double, promotion int, "
              "revenue double, loaded_at timestamp")
    rows = [(d, "a", 1.0, 2.0, 0, 2.0, None) for d in ("3-2-2024", "3-2-2024", "2024/02/04", "none", None)]
    got = clean.typed_sales(spark.createDataFrame(rows, schema))
    steps = got._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in steps[steps.rindex("AS _date"):]  # nothing below the grouping reads dates
    assert sorted(str(r["date"]) for r in got.collect()) == ["2024-02-03", "2024-02-03", "2024-02-04"]


def test_product_keys_are_read_after_equal_texts_are_grouped(spark):
    schema = ("date string, sku_id string, units_sold double, unit_price double, promotion int, "
              "revenue double, loaded_at timestamp")
    rows = [("3-2-2024", k, 1.0, 2.0, 0, 2.0, None) for k in (" 12.0 ", " 12.0 ", "12", "7.0.0", " ", ".0", None)]
    got = clean.typed_sales(spark.createDataFrame(rows, schema))
    steps = got._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in steps[steps.rindex("AS _sku"):]  # nothing below the grouping reads keys
    assert sorted(r["sku_id"] for r in got.collect()) == ["12", "12", "12", "7.0"]
