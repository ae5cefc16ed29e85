-- Typed sales rows, each under the first repair that fits it.
WITH rows AS (
  SELECT DISTINCT * FROM (
    SELECT coalesce(
        try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
        try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'),
        try_strptime(t, '%d-%m-%y'), try_strptime(t, '%d/%m/%y'),
        try_strptime(t, '%d-%m-%Y %H:%M:%S'), try_strptime(t, '%d/%m/%Y %H:%M:%S'),
        try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M:%S'))::DATE AS date,
      nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
      CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END AS u,
      CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS p,
      promotion::INTEGER AS promotion,
      CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS r, loaded_at
    FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM sales_daily) s) x
  WHERE sku_id IS NOT NULL AND date IS NOT NULL)
SELECT date, sku_id, round_even(r / p, 0) AS units_sold, p AS unit_price, promotion, r AS revenue, loaded_at, 'units' AS repair
FROM rows WHERE u IS NULL AND p > 0 AND r >= 0
UNION ALL
SELECT date, sku_id, u, r / u, promotion, r, loaded_at, 'price' FROM rows WHERE coalesce(p, 0) <= 0 AND u > 0 AND r > 0
UNION ALL
SELECT date, sku_id, u, p, promotion, u * p, loaded_at, 'revenue' FROM rows WHERE r IS NULL AND u IS NOT NULL AND p > 0
UNION ALL
SELECT date, sku_id, CASE WHEN k THEN u / 100 ELSE u END, p, promotion, r, loaded_at, CASE WHEN k THEN 'keying' ELSE 'none' END
FROM (SELECT *, coalesce(u > 0 AND p > 0 AND r >= 1 AND abs(u * p / 100 - r) <= 0.01, false) AS k FROM rows
      WHERE NOT coalesce(u IS NULL AND p > 0 AND r >= 0, false) AND NOT coalesce(coalesce(p, 0) <= 0 AND u > 0 AND r > 0, false)
        AND NOT coalesce(r IS NULL AND u IS NOT NULL AND p > 0, false)) o
