SELECT date, sku_id, on_hand_units, on_order_units, lead_time_days, reorder_point, safety_level, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_id, date ORDER BY loaded_at,
           on_hand_units DESC NULLS LAST, on_order_units DESC NULLS LAST, lead_time_days DESC NULLS LAST,
           reorder_point DESC NULLS LAST, safety_level DESC NULLS LAST) AS rn
  FROM (
    SELECT coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                    try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'))::DATE AS date,
           nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
           greatest(coalesce(CASE WHEN isnan(on_hand_units) THEN NULL ELSE on_hand_units END, 0), 0) AS on_hand_units,
           greatest(coalesce(CASE WHEN isnan(on_order_units) THEN NULL ELSE on_order_units END, 0), 0) AS on_order_units,
           greatest(coalesce(CASE WHEN isnan(lead_time_days) THEN NULL ELSE lead_time_days END, 0), 0) AS lead_time_days,
           greatest(coalesce(CASE WHEN isnan(reorder_point) THEN NULL ELSE reorder_point END, 0), 0) AS reorder_point,
           safety_level, loaded_at
    FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM inventory_snapshots) r) q
  WHERE sku_id IS NOT NULL AND date IS NOT NULL) z
WHERE rn = 1
