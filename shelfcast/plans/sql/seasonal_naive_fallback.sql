SELECT p.sku_id, p.week_start, p.weekly_units_sold,
       CASE WHEN q.weekly_units_sold IS NULL THEN p.weekly_units_sold ELSE greatest(q.weekly_units_sold, 0) END AS forecast_weekly_demand
FROM panel p LEFT JOIN panel q ON q.sku_id = p.sku_id AND q.week_start = p.week_start - INTERVAL 364 DAY
