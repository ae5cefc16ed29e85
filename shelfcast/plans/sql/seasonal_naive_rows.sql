SELECT sku_id, week_start, weekly_units_sold,
       CASE WHEN l IS NULL THEN NULL ELSE greatest(l, 0) END AS seasonal_naive_forecast
FROM (SELECT *, lag(weekly_units_sold, 52) OVER (PARTITION BY sku_id ORDER BY week_start) AS l FROM panel) z
