SELECT p.sku_id, p.week_start, p.weekly_units_sold, greatest(q.weekly_units_sold, 0) AS seasonal_naive_forecast
FROM panel p JOIN panel q ON q.sku_id = p.sku_id AND q.week_start = p.week_start - INTERVAL 364 DAY
