"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<query>.sql`` file is the statement for one query, over the raw
tables registered as views under their names. Shared steps (``_*.sql``) are
prepended as common table expressions. The test suite runs these statements
in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Which shared steps each statement needs, in order.
NEEDS = {
    "daily_sales": ["_clean_sales"],
    "monthly_sales": ["_clean_sales"],
    "dataset_overview": ["_clean_sales"],
    "clean_sales_daily": ["_clean_sales"],
    "build_weekly_panel": ["_clean_sales", "_panel"],
    "seasonal_naive_fallback": ["_clean_sales", "_panel"],
    "seasonal_naive_rows": ["_clean_sales", "_panel"],
    "composite_risk": ["_clean_sales", "_panel"],
    "build_daily_table": ["_clean_sales", "_panel", "_calendar"],
    "weekly_lag_features": ["_clean_sales", "_panel"],
    "sku_supply_risk": ["_clean_sales", "_panel"],
    "describe_numeric": ["_clean_sales"],
    "iqr_outliers": ["_clean_sales"],
    "reorder_summary": ["_clean_sales", "_panel"],
    "history_coverage": ["_clean_sales", "_panel"],
    "key_coverage": ["_clean_sales", "_panel"],
    "markdown_summary": ["_clean_sales", "_panel", "_risk"],
    "reorder_list": ["_clean_sales", "_panel", "_risk"],
    "risk_summary": ["_clean_sales", "_panel", "_risk"],
    "position_audit": ["_clean_sales", "_panel", "_risk"],
    "zero_stock_skus": ["_clean_sales", "_panel", "_risk"],
    "forecast_vs_stock": ["_clean_sales", "_panel", "_risk"],
    "seasonal_naive_by_date": ["_clean_sales", "_panel"],
    "seasonal_naive_future": ["_clean_sales", "_panel"],
    "baseline_evaluation": ["_clean_sales", "_panel"],
    "validate_score_requests": ["_clean_sales", "_panel"],
    "top_risk_records": ["_clean_sales", "_panel", "_risk"],
    "category_share": ["_clean_sales", "_panel"],
    "sku_demand_profile": ["_clean_sales"],
    "decision_grid": ["_clean_sales", "_panel", "_supply"],
    "business_summary": ["_clean_sales", "_panel", "_supply"],
    "top_sales_at_risk": ["_clean_sales", "_panel", "_supply"],
    "backtest_seasonal_naive": ["_clean_sales", "_panel"],
    "inventory_position": ["_clean_sales", "_panel", "_risk"],
    "reorder_plan": ["_clean_sales", "_panel", "_risk"],
    "excess_inventory": ["_clean_sales", "_panel", "_risk"],
    "markdown_list": ["_clean_sales", "_panel", "_risk"],
    "join_inventory_asof": ["_clean_sales", "_panel"],
    "join_inventory_exact": ["_clean_sales", "_panel"],
    "weekly_calendar_features": ["_clean_sales", "_panel"],
    "encode_sku": ["_clean_sales", "_panel"],
    "rolling_origin_folds": ["_clean_sales", "_panel"],
    "risk_explanation": ["_clean_sales", "_panel", "_risk"],
    "inventory_decision": ["_clean_sales", "_panel", "_risk"],
    "decision_impact": ["_clean_sales", "_panel", "_supply"],
    "date_spine_fill": ["_clean_sales"],
    "rolling_risk": ["_clean_sales", "_panel"],
    "top_per_quadrant": ["_clean_sales", "_panel", "_supply", "_grid"],
    "label_distribution": ["_clean_sales", "_panel", "_supply", "_grid"],
    "top_risky_skus": ["_clean_sales", "_panel", "_supply"],
    "markdown_plan": ["_clean_sales", "_panel", "_risk"],
    "stock_samples": ["_clean_sales", "_panel", "_risk"],
    "filter_risk_band": ["_screen"],
    "filter_by_dimensions": ["_screen"],
    "correlation_matrix": ["_clean_sales"],
    "histogram": ["_clean_sales", "_panel", "_risk"],
    "bucket_distribution": ["_clean_sales", "_panel", "_risk"],
    "forward_fill_stock": ["_clean_sales", "_panel"],
    "validate_weekly_series": ["_clean_sales", "_panel"],
    "stockout_rule_audit": ["_clean_sales", "_panel", "_risk"],
    "quality_warnings": ["_clean_sales", "_panel", "_risk"],
    "stock_sign_profile": ["_clean_sales", "_panel", "_risk"],
    "correlation_importance": ["_clean_sales", "_panel", "_calendar"],
    "formula_audit": ["_clean_sales", "_panel", "_risk"],
    "reconcile_skus": ["_clean_sales", "_panel"],
    "reconcile_dates": ["_clean_sales", "_panel"],
    "daily_features_extended": ["_clean_sales", "_panel"],
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name.startswith("_"):
            continue
        body = _text(name)
        parts = [_text(n) for n in NEEDS.get(name, [])]
        out[name] = body if not parts else "WITH " + ",\n".join(parts) + "\n" + body
    return out
