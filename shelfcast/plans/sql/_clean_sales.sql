-- Cleaned sales rows: normalised keys, first matching date format, measures floored at 0, distinct.
clean_sales AS (
  SELECT DISTINCT * FROM (
    SELECT
      coalesce(
        try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
        try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'),
        try_strptime(t, '%d-%m-%y'), try_strptime(t, '%d/%m/%y'),
        try_strptime(t, '%d-%m-%Y %H:%M:%S'), try_strptime(t, '%d/%m/%Y %H:%M:%S'),
        try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M:%S'))::DATE AS date,
      nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
      greatest(coalesce(CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END, 0), 0) AS units_sold,
      greatest(coalesce(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, 0), 0) AS unit_price,
      coalesce(promotion, 0)::INTEGER AS promotion,
      greatest(coalesce(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END, 0), 0) AS revenue,
      loaded_at
    FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM sales_daily) r
  ) x
  WHERE sku_id IS NOT NULL AND date IS NOT NULL
)
