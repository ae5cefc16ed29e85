"""Plan shape: no Python UDFs, filters reach the scan, no per-SKU window over sales rows."""

from __future__ import annotations

import os

from shelfcast.plans import core_jobs, risk_jobs, stages


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_core_plans(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for job in (core_jobs.build_daily_table, core_jobs.build_weekly_panel,
                risk_jobs.weekly_risk_scores, risk_jobs.sku_supply_risk):
        p = plan(job(spark, src))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_daily_windows_are_blocked(spark, data_dir):
    from shelfcast.operators import joins
    src = os.path.join(data_dir, "sf0.001")
    base = joins.daily_base(stages.clean_sales(spark, src), stages.clean_master(spark, src),
                            stages.clean_calendar(spark, src), stages.clean_snapshots(spark, src))
    p = plan(joins.add_daily_lags(base))
    # Every window over sales rows is partitioned by the SKU and a day or a block.
    for line in p.splitlines():
        if "Window [" in line and "lag(units_sold" in line:
            assert "_blk" in line


def test_filter_pushed_to_scan(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    df = stages.clean_sales(spark, src).where("sku_id = '101'").select("date", "units_sold")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(sku_id), EqualTo(sku_id,101)]" in p
    assert "ReadSchema: struct<date:date,sku_id:string,units_sold:double>" in p


def test_master_join_is_broadcast(spark, data_dir):
    from shelfcast.operators import joins
    src = os.path.join(data_dir, "sf0.001")
    base = joins.daily_base(stages.clean_sales(spark, src), stages.clean_master(spark, src),
                            stages.clean_calendar(spark, src), stages.clean_snapshots(spark, src))
    p = base._jdf.queryExecution().optimizedPlan().toString()
    # The checked-size hint on the per-SKU master and the calendar reaches the plan.
    assert p.count("strategy=broadcast") >= 2


def test_ranked_list_has_no_single_partition_window(spark, data_dir):
    from shelfcast.operators import rankings
    src = os.path.join(data_dir, "sf0.001")
    lst = rankings.reorder_list(stages.weekly_risk(spark, src))
    lines = plan(lst).splitlines()
    # The only single-partition step gathers one count per partition of the
    # sorted list (the rank offsets), never the list rows themselves.
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert any("_part" in nxt for nxt in lines[i + 1:i + 3]), lines[i:i + 3]
