, req AS (
  SELECT request_id, CAST(any_value(sku_id) AS VARCHAR) AS sku_id,
         coalesce(any_value(forecast_weeks), 6) AS forecast_weeks, coalesce(any_value(lead_time_weeks), 1) AS lead_time_weeks
  FROM score_requests GROUP BY request_id
), w AS (SELECT sku_id, count(*) AS n FROM panel GROUP BY sku_id)
SELECT request_id, req.sku_id, forecast_weeks, lead_time_weeks,
       CASE WHEN req.sku_id IS NULL THEN 'missing_sku'
            WHEN forecast_weeks NOT BETWEEN 6 AND 8 THEN 'bad_forecast_weeks'
            WHEN lead_time_weeks NOT BETWEEN 1 AND 8 THEN 'bad_lead_time'
            WHEN w.n IS NULL THEN 'unknown_sku'
            WHEN w.n < 52 THEN 'short_history' ELSE 'ok' END AS status
FROM req LEFT JOIN w ON w.sku_id = req.sku_id
