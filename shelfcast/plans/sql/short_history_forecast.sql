-- Level of the last four weeks, scaled by the category's totals a year before, week by week.
, short AS (SELECT sku_id, count(*) AS history_weeks, max(week_start) AS last_week, arg_max(coalesce(category, '-'), week_start) AS category
            FROM panel GROUP BY sku_id HAVING count(*) < 52),
totals AS (SELECT coalesce(category, '-') AS category, week_start, sum(weekly_units_sold) AS total FROM panel GROUP BY ALL),
levels AS (SELECT s.sku_id, (SELECT avg(weekly_units_sold) FROM (SELECT weekly_units_sold FROM panel p WHERE p.sku_id = s.sku_id ORDER BY week_start DESC LIMIT 4) l) AS level
           FROM short s),
steps AS (SELECT *, (last_week + 7 * forecast_week)::DATE AS week_start FROM short, (SELECT unnest(range(1, 7))::INTEGER AS forecast_week) h),
seasons AS (
  SELECT s.sku_id, s.forecast_week, any_value(t.total) AS total, count(b.total) AS n, avg(b.total) AS before
  FROM steps s LEFT JOIN totals t ON t.category = s.category AND t.week_start = s.week_start - 364
  LEFT JOIN totals b ON b.category = s.category AND b.week_start IN (s.last_week - 364, s.last_week - 371, s.last_week - 378, s.last_week - 385)
  GROUP BY ALL),
demand AS (SELECT *, level * CASE WHEN n = 4 AND total IS NOT NULL AND before <> 0 THEN total / before ELSE 1 END AS d
           FROM steps JOIN levels USING (sku_id) JOIN seasons USING (sku_id, forecast_week))
SELECT sku_id, forecast_week, week_start, history_weeks, round_even(d * 100, 0) / 100, round_even(d * 0.8 * 100, 0) / 100, round_even(d * 1.2 * 100, 0) / 100
FROM demand
