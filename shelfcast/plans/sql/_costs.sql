-- Cost per SKU of the master; 70 percent of the list price where none is recorded.
costs AS (
  SELECT sku_id, CASE WHEN unit_cost = 0 THEN 0.7 * list_price ELSE unit_cost END AS cost FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY list_price, product_name, category) AS rn
    FROM (
      SELECT nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
             coalesce(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), 'Unknown') AS product_name,
             coalesce(upper(nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '')), 'UNKNOWN') AS category,
             greatest(coalesce(CASE WHEN isnan(list_price) THEN NULL ELSE list_price END, 0), 0) AS list_price,
             greatest(coalesce(CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END, 0), 0) AS unit_cost
      FROM sku_master) m
    WHERE sku_id IS NOT NULL) z
  WHERE rn = 1
)
