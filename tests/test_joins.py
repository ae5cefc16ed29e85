"""As-of stock join against a brute-force lookup, on rows built here."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators.joins import asof_stock, join_inventory_asof


def d(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_asof_matches_brute_force(spark):
    sales = [("A", d(0), 1.0), ("A", d(5), 2.0), ("A", d(5), 3.0), ("A", d(9), 1.0),
             ("B", d(2), 1.0), ("C", d(3), 4.0)]
    snaps = [("A", d(1), 10.0), ("A", d(5), 20.0), ("A", d(8), 30.0), ("B", d(0), 7.0),
             ("D", d(0), 1.0)]
    s = spark.createDataFrame(sales, "sku_id string, date date, units_sold double")
    k = spark.createDataFrame(snaps, "sku_id string, date date, on_hand_units double") \
        .selectExpr("*", "0.0 as on_order_units", "3.0 as lead_time_days")
    got = join_inventory_asof(s, k).select("sku_id", "date", "units_sold", "snapshot_date",
                                           "on_hand_units").collect()
    want = []
    for sku, day, u in sales:
        cands = [(sd, oh) for ss, sd, oh in snaps if ss == sku and sd <= day]
        best = max(cands) if cands else (None, None)
        want.append((sku, day, u, best[0], best[1]))
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert len(got) == len(sales)


def test_asof_never_looks_ahead(spark):
    keys = spark.createDataFrame([("A", d(3))], "sku_id string, date date")
    snaps = spark.createDataFrame([("A", d(4), 1.0, 0.0, 0.0, 0.0)],
                                  "sku_id string, date date, on_hand_units double, "
                                  "on_order_units double, lead_time_days double, "
                                  "reorder_point double")
    row = asof_stock(keys, snaps).collect()[0]
    assert row["snapshot_date"] is None and row["on_hand_units"] is None
