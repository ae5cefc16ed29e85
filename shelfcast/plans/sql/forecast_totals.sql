-- Totals and the mean in exact cents; a mean that is an exact half-cent rounds to even.
WITH log AS (SELECT *, CAST(week_start AS DATE) AS wk FROM (SELECT DISTINCT * FROM forecast_log) l),
g AS (
  SELECT run_id, sku_id, any_value(model_name) AS model_name, count(*) AS n,
         sum(CAST(round(predicted_demand * 100) AS BIGINT)) AS c_pred,
         sum(CAST(round(lower_bound_80 * 100) AS BIGINT)) AS c_low,
         sum(CAST(round(upper_bound_80 * 100) AS BIGINT)) AS c_up,
         max(predicted_demand) AS peak_forecast,
         list({'forecast_week': forecast_week, 'week_start': wk, 'predicted_demand': predicted_demand}
              ORDER BY forecast_week, wk, predicted_demand) AS weeks
  FROM log GROUP BY run_id, sku_id
), m AS (SELECT *, c_pred // n AS q, c_pred - (c_pred // n) * n AS r FROM g)
SELECT run_id, sku_id, model_name, n::INTEGER AS horizon_weeks, c_pred / 100.0 AS total_forecast_units,
       c_low / 100.0 AS total_lower_80, c_up / 100.0 AS total_upper_80,
       (CASE WHEN 2 * r > n THEN q + 1 WHEN 2 * r = n THEN q + (q % 2) ELSE q END) / 100.0 AS mean_forecast,
       peak_forecast, weeks
FROM m
