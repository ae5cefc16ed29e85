, sc AS (
  SELECT l.model_name, p.weekly_units_sold AS a, l.predicted_demand AS pr
  FROM log l JOIN panel p ON p.sku_id = l.sku_id AND p.week_start = l.wk
), agg AS (
  SELECT model_name, avg(abs(a - pr)) AS mae, sqrt(avg((a - pr) * (a - pr))) AS rmse,
         sum((a - pr) * (a - pr)) AS sse, var_pop(a) * count(a) AS sst,
         avg(abs(a - pr) / CASE WHEN a = 0 THEN 1.0 ELSE abs(a) END * 100.0) AS mape,
         sum(abs(a - pr)) AS e, sum(abs(a)) AS t
  FROM sc GROUP BY model_name
)
SELECT model_name, round_even(mae * 10000, 0) / 10000 AS mae, round_even(rmse * 10000, 0) / 10000 AS rmse,
       round_even((CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1.0 - sse / sst END) * 10000, 0) / 10000 AS r2,
       round_even(mape * 100, 0) / 100 AS mape,
       round_even((CASE WHEN t = 0 THEN 0.0 ELSE e * 100.0 / t END) * 100, 0) / 100 AS wape
FROM agg
