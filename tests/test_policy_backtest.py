"""Reorder policies replayed week by week in plain Python."""

from __future__ import annotations

import math
import os
import statistics

import pytest

from shelfcast.operators import policy_backtest
from shelfcast.plans import stages


def replay(rows, policy):
    """One SKU's panel rows (week_start, units, lead time, reorder point) under a policy."""
    first, last = min(rows)[0], max(rows)[0]
    found = {r[0]: r[1:] for r in rows}
    demands, lead, point, orders = [], 14.0, 0.0, {}
    stock, lost, short, ordered, held = None, 0.0, 0, 0.0, 0.0
    for week in range((last - first).days // 7 + 1):
        units, new_lead, new_point = next((v for k, v in found.items() if (k - first).days == 7 * week), (0.0, None, None))
        demands.append(units)
        lead = min(max(new_lead, 1.0), 365.0) if new_lead and new_lead > 0 else lead
        point = new_point if new_point and new_point > 0 else point
        deviation = statistics.stdev(demands) if week else 0.0
        safety = point if policy == "reorder_point" else 1.645 * deviation * math.sqrt(lead / 7)
        target = statistics.fmean(demands[-4:]) * lead / 7 + safety
        stock = math.ceil(round(target, 2)) if stock is None else stock
        stock += orders.pop(week, 0)
        lost, short = lost + max(units - stock, 0), short + (units > stock)
        stock = max(stock - units, 0)
        held += stock
        order = max(math.ceil(round(target - stock - sum(orders.values()), 2)), 0)
        due = week + math.ceil(lead / 7)
        orders[due] = orders.get(due, 0) + order
        ordered += order
    demand = sum(demands)
    return (len(demands), demand, lost, 100 * (demand - lost) / demand if demand else None, short, ordered, held / len(demands))


def test_totals_add_up_per_policy(spark):
    rows = [("a", "p", 2, 10.0, 1.0, 90.0, 1, 5.0, 3.0), ("b", "p", 2, 30.0, 3.0, 90.0, 1, 7.0, 4.0), ("a", "q", 2, 0.0, 0.0, None, 0, 0.0, 1.0)]
    replays = spark.createDataFrame(rows, "sku_id string, policy string, weeks long, demand_units double, lost_units double, "
                                          "fill_rate_percent double, stockout_weeks long, ordered_units double, mean_stock double")
    got = sorted(tuple(r) for r in policy_backtest.policy_totals(replays).collect())
    assert got == [("p", 2, 40.0, 4.0, 90.0, 2, 12.0, 7.0), ("q", 1, 0.0, 0.0, None, 0, 0.0, 1.0)]
