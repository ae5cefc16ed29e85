SELECT sku_id, product_name, category, subcategory, list_price, unit_cost, reorder_point, launch_date FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY list_price, product_name, category) AS rn
  FROM (
    SELECT nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
           coalesce(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), 'Unknown') AS product_name,
           coalesce(upper(nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '')), 'UNKNOWN') AS category,
           coalesce(upper(nullif(regexp_replace(subcategory, '^\s+|\s+$', '', 'g'), '')), 'UNKNOWN') AS subcategory,
           greatest(coalesce(CASE WHEN isnan(list_price) THEN NULL ELSE list_price END, 0), 0) AS list_price,
           greatest(coalesce(CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END, 0), 0) AS unit_cost,
           greatest(coalesce(CASE WHEN isnan(reorder_point) THEN NULL ELSE reorder_point END, 0), 0) AS reorder_point,
           coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                    try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'))::DATE AS launch_date
    FROM (SELECT *, regexp_replace(CAST(launch_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM sku_master) r) m
  WHERE sku_id IS NOT NULL) z
WHERE rn = 1
