-- Every calendar week between a SKU's first and last one, without demand where the panel has none.
, spans AS (SELECT sku_id, min(week_start) AS a, max(week_start) AS b FROM panel GROUP BY sku_id),
weeks AS (SELECT sku_id, unnest(generate_series(a, b, INTERVAL 7 DAY))::DATE AS week_start FROM spans),
demand AS (
  SELECT w.sku_id, count(*) AS weeks, avg(coalesce(weekly_units_sold, 0)) AS mean_weekly_demand,
         stddev_samp(coalesce(weekly_units_sold, 0)) AS demand_std
  FROM weeks w LEFT JOIN panel p USING (sku_id, week_start) GROUP BY w.sku_id),
lead AS (SELECT sku_id, arg_max(lead_time_days, date) AS days FROM clean_snaps WHERE lead_time_days > 0 GROUP BY sku_id)
SELECT sku_id, weeks, mean_weekly_demand, demand_std,
       least(greatest(coalesce(days, 14.0), 1.0), 365.0) AS lead_time_days,
       1.645 * demand_std * sqrt(least(greatest(coalesce(days, 14.0), 1.0), 365.0) / 7) AS safety_stock
FROM demand LEFT JOIN lead USING (sku_id)
