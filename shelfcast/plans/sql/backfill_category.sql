, cat AS (SELECT sku_id, arg_min(category, week_start) FILTER (WHERE category IS NOT NULL) AS category
          FROM panel GROUP BY sku_id)
SELECT DISTINCT l.run_id, l.sku_id, l.forecast_week::INTEGER AS forecast_week, c.category
FROM log l LEFT JOIN cat c ON c.sku_id = l.sku_id
