, latest AS (SELECT sku_id, arg_max(run_id, (issued_at, run_id)) AS run_id FROM log GROUP BY sku_id),
lr AS (SELECT l.sku_id, l.wk AS week_start, max(l.predicted_demand) AS forecast
       FROM log l JOIN latest USING (sku_id, run_id) GROUP BY l.sku_id, l.wk),
k AS (SELECT coalesce(p.sku_id, lr.sku_id) AS sku_id, coalesce(p.week_start, lr.week_start) AS week_start,
             p.weekly_units_sold AS actual, lr.forecast
      FROM panel p FULL JOIN lr ON lr.sku_id = p.sku_id AND lr.week_start = p.week_start)
SELECT k.sku_id, k.week_start, actual, forecast, b.weekly_units_sold AS baseline
FROM k LEFT JOIN panel b ON b.sku_id = k.sku_id AND b.week_start = k.week_start - INTERVAL 364 DAY
