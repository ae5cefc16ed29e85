-- Exact summary statistics of the cleaned sales measures (quartiles interpolated).
, m AS (
  SELECT 'units_sold' AS column_name, units_sold AS v FROM clean_sales
  UNION ALL SELECT 'unit_price', unit_price FROM clean_sales
  UNION ALL SELECT 'revenue', revenue FROM clean_sales
  UNION ALL SELECT 'promotion', promotion::DOUBLE FROM clean_sales
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM m GROUP BY column_name
