WITH v AS (
  SELECT 'sales_daily' AS table_name, 'date' AS column_name, CAST(date AS VARCHAR) AS raw FROM sales_daily
  UNION ALL SELECT 'inventory_snapshots', 'date', CAST(date AS VARCHAR) FROM inventory_snapshots
  UNION ALL SELECT 'calendar', 'date', CAST(date AS VARCHAR) FROM calendar
  UNION ALL SELECT 'sku_master', 'launch_date', CAST(launch_date AS VARCHAR) FROM sku_master
), p AS (
  SELECT table_name, column_name,
         coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                  try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'),
                  try_strptime(t, '%d-%m-%y'), try_strptime(t, '%d/%m/%y'),
                  try_strptime(t, '%d-%m-%Y %H:%M:%S'), try_strptime(t, '%d/%m/%Y %H:%M:%S'),
                  try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M:%S'))::DATE AS d
  FROM (SELECT *, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS t FROM v) x
)
SELECT table_name, column_name, count(*) AS total, count(d) AS valid, count(*) - count(d) AS invalid,
       min(d) AS min_date, max(d) AS max_date
FROM p GROUP BY table_name, column_name
