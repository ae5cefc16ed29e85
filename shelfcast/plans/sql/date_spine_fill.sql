, span AS (SELECT min(date) AS lo, max(date) AS hi FROM clean_sales),
skus AS (SELECT DISTINCT sku_id FROM clean_sales),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
sums AS (SELECT sku_id, date, sum(units_sold) AS u FROM clean_sales GROUP BY sku_id, date)
SELECT k.sku_id, d.date, coalesce(s.u, 0.0) AS units_sold, s.u IS NULL AS filled
FROM skus k CROSS JOIN days d LEFT JOIN sums s ON s.sku_id = k.sku_id AND s.date = d.date
