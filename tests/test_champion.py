"""The whole training job on a made-up panel where a tree model wins, and its replay."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from shelfcast.operators import risk
from shelfcast.plans import  stages


def test_recorded_safety_stock_counts_where_given(spark):
    rows = [(8.0, 20.0, 8.0), (None, 20.0, 20.0), (0.0, 20.0, 24.0), (-3.0, 20.0, 24.0), (None, None, 0.0)]
    panel = spark.createDataFrame([(i, 5.0, 50.0, 0.0, 7.0, level, point) for i, (level, point, _) in enumerate(rows)],
                                  "sku_id int, forecast_weekly_demand double, on_hand_units double, "
                                  "on_order_units double, lead_time_days double, safety_level double, reorder_point double")
    got = risk.inventory_position(panel, risk.RiskPolicy(recorded_safety=True)).orderBy("sku_id").collect()
    assert [r["safety_level"] for r in got] == [want for *_, want in rows]
