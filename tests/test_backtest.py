"""Rolling-origin folds and the seasonal-naive backtest on panels built here."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.operators import forecast


def panel(spark, weeks, skus=("A", "B")):
    start = dt.date(2022, 1, 3)
    rows = [(s, start + dt.timedelta(days=7 * i), float(10 + (i % 52) + j))
            for j, s in enumerate(skus) for i in range(weeks)]
    return spark.createDataFrame(rows, "sku_id string, week_start date, weekly_units_sold double")


def test_fold_bounds(spark):
    p = panel(spark, 130)
    folds = {r["fold"]: r for r in forecast.rolling_origin_folds(p, 5).collect()}
    v = 130 // 6
    start = dt.date(2022, 1, 3)
    for i in range(1, 6):
        r = folds[i]
        assert r["train_start"] == start
        assert r["train_end"] == start + dt.timedelta(days=7 * (i * v - 1))
        assert r["val_start"] == start + dt.timedelta(days=7 * (i * v))
        assert r["val_end"] == start + dt.timedelta(days=7 * (i * v + v - 1))
        assert (r["train_weeks"], r["val_weeks"]) == (i * v, v)


def test_too_few_weeks_fails(spark):
    with pytest.raises(ValueError):
        forecast.rolling_origin_folds(panel(spark, 7), 5)


def test_baseline_looks_only_into_training_weeks(spark):
    p = panel(spark, 130)
    folds = forecast.rolling_origin_folds(p, 5)
    out = {r["fold"]: r for r in forecast.backtest_seasonal_naive(p, folds).collect()}
    rows = {(r[0], r[1]): r[2] for r in p.collect()}
    pooled_num = pooled_den = 0.0
    for f in folds.collect():
        num = den = 0.0
        n = 0
        for (sku, wk), y in rows.items():
            if not f["val_start"] <= wk <= f["val_end"]:
                continue
            prev = wk - dt.timedelta(days=364)
            if (sku, prev) in rows and f["train_start"] <= prev <= f["train_end"]:
                num += abs(y - max(rows[(sku, prev)], 0.0))
                den += abs(y)
                n += 1
        if n:
            assert out[f["fold"]]["validation_rows"] == n
            assert out[f["fold"]]["wape"] == pytest.approx(100 * num / den)
            pooled_num, pooled_den = pooled_num + num, pooled_den + den
        else:
            assert f["fold"] not in out
    assert out[None]["wape"] == pytest.approx(100 * pooled_num / pooled_den)


def test_forecasting_stops_on_a_failed_series_check(spark, monkeypatch):
    from shelfcast.plans import model_jobs, stages

    # A made-up panel with a repeated SKU-week, which fails the series check.
    rows = [("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 1), 2.0)]
    bad = spark.createDataFrame(rows, "sku_id string, week_start date, weekly_units_sold double")
    monkeypatch.setattr(stages, "weekly_panel", lambda *a, **k: bad)
    with pytest.raises(ValueError, match="failed validation"):
        model_jobs.checked_panel(spark, "unused")
