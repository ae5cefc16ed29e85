, g AS (
  SELECT *, CASE WHEN primary_risk = 'OVERSTOCK' AND overstock_risk_score >= 0.75 THEN 'Markdown / Clear'
                 WHEN primary_risk = 'STOCKOUT' AND stockout_risk_score >= 0.75 THEN 'Reorder Now'
                 WHEN stockout_risk_score >= 0.40 OR overstock_risk_score >= 0.40 THEN 'Watch / Volatile'
                 ELSE 'Healthy' END AS q
  FROM supply
)
SELECT round_even(coalesce(sum(sales_at_risk), 0) * 100, 0) / 100 AS total_sales_at_risk,
       round_even(coalesce(sum(capital_locked), 0) * 100, 0) / 100 AS total_capital_locked,
       round_even(coalesce(sum(capital_locked) FILTER (WHERE q = 'Markdown / Clear'), 0) * 100, 0) / 100 AS markdown_capital_locked,
       round_even(coalesce(sum(sales_at_risk) FILTER (WHERE q = 'Reorder Now'), 0) * 100, 0) / 100 AS reorder_sales_at_risk
FROM g
