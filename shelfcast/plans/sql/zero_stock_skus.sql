, per AS (
  SELECT sku_id, count(*) AS rows, avg(forecast_weekly_demand) AS mean_forecast, avg(available_inventory) AS mean_available,
         avg(inventory_coverage_weeks) AS mean_coverage_weeks, avg(risk_score) AS mean_risk_score,
         count(*) FILTER (WHERE available_inventory = 0) AS zero_stock_rows
  FROM risk_table GROUP BY sku_id
), r AS (
  SELECT *, round_even(zero_stock_rows * 100.0 / rows * 100, 0) / 100 AS zero_stock_pct FROM per
)
SELECT sku_id, row_number() OVER (ORDER BY zero_stock_pct DESC, sku_id)::INTEGER AS rank, rows, mean_forecast,
       mean_available, mean_coverage_weeks, mean_risk_score, zero_stock_rows, zero_stock_pct
FROM r ORDER BY zero_stock_pct DESC, sku_id LIMIT 30
