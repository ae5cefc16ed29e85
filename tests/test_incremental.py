"""Upserts, history appends and streams against their batch equivalents."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from shelfcast.plans import stages, upserts
from tests.compare import same_rows


def test_daily_demand_upsert_is_idempotent_and_matches_batch(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    first = [tuple(r) for r in upserts.daily_demand_upsert(spark, src).collect()]
    again = [tuple(r) for r in upserts.daily_demand_upsert(spark, src).collect()]
    assert same_rows(first, again)[0]
    batch = stages.clean_sales(spark, src).groupBy("sku_id", "date").agg(
        F.sum("units_sold"), F.sum("revenue"), F.count(F.lit(1)), F.max("loaded_at"))
    ok, msg = same_rows(first, [tuple(r) for r in batch.collect()])
    assert ok, msg


def test_rows_that_arrive_later_on_a_merged_day_are_added(spark, tmp_path):
    schema = "sku_id string, date date, units_sold double, revenue double, loaded_at timestamp"
    day = datetime.date(2024, 3, 1)
    morning = ("101", day, 5.0, 10.0, datetime.datetime(2024, 3, 2, 8))
    evening = ("101", day, 7.0, 14.0, datetime.datetime(2024, 3, 2, 20))
    undated = ("101", day, 1.0, 2.0, None)
    units = []
    for rows in ([morning], [morning, evening], [evening, morning, morning], [morning, evening, undated]):
        out = upserts.merge_sales_loads(spark, spark.createDataFrame(rows, schema), str(tmp_path / "demand"))
        units += [(r["units_sold"], r["rows"]) for r in out.collect()]
    assert units == [(5.0, 1), (12.0, 2), (12.0, 2), (13.0, 3)]


def test_snapshot_corrections_latest_wins(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    out = upserts.apply_snapshot_corrections(spark, src)
    assert out.groupBy("sku_id", "date").count().where("count > 1").count() == 0
    first = [tuple(r) for r in out.collect()]
    again = [tuple(r) for r in upserts.apply_snapshot_corrections(spark, src).collect()]
    assert same_rows(first, again)[0]
    # The latest load wins for every (SKU, day).
    typed = upserts.clean.typed_snapshots(upserts.stages.raw(spark, src, "inventory_snapshots"))
    latest = {(r[0], r[1]): r[2] for r in
              typed.groupBy("sku_id", "date").agg(F.max("loaded_at")).collect()}
    assert len(first) == len(latest)
    assert all(latest[(r[0], r[1])] == r[7] for r in first)


def test_csv_round_trip(spark, tmp_path):
    from shelfcast.sources import extracts
    from shelfcast.sources.workspace import write_table

    # Made-up rows with a padded key, a day-first date and a blank price.
    df = spark.createDataFrame([(" 101 ", "05-01-2024", "3", ""), ("102.0", "2024-01-06", "1", "2.5")],
                               "sku_id string, date string, units_sold string, unit_price string")
    write_table(df, str(tmp_path / "sales_daily.csv"), fmt="csv")
    back = extracts.read_extract(spark, str(tmp_path), "sales_daily")
    rows = sorted(tuple(r) for r in back.select("sku_id", "date", "units_sold", "unit_price")
                  .collect())
    assert rows == [(" 101 ", "05-01-2024", 3.0, None), ("102.0", "2024-01-06", 1.0, 2.5)]
