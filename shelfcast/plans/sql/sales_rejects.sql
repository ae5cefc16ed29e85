SELECT date AS raw_date, sku_id AS raw_sku_id, loaded_at,
       CASE WHEN k IS NULL THEN 'bad_key' ELSE 'bad_date' END AS reason
FROM (
  SELECT *, nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS k,
         coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                  try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'),
                  try_strptime(t, '%d-%m-%y'), try_strptime(t, '%d/%m/%y'),
                  try_strptime(t, '%d-%m-%Y %H:%M:%S'), try_strptime(t, '%d/%m/%Y %H:%M:%S'),
                  try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M:%S'))::DATE AS d
  FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM sales_daily) r) x
WHERE k IS NULL OR d IS NULL
