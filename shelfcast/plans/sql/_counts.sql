-- Stock counts that say what was on hand, one per SKU and date: the last loaded, then the largest.
counts AS (
  SELECT sku_id, date, on_hand_units, on_order_units FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id, date ORDER BY loaded_at DESC, on_hand_units DESC) AS rn FROM (
      SELECT coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                      try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'))::DATE AS date,
             nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
             on_hand_units, on_order_units, loaded_at
      FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM inventory_snapshots) r
      WHERE on_hand_units IS NOT NULL AND NOT isnan(on_hand_units)) q
    WHERE sku_id IS NOT NULL AND date IS NOT NULL) z
  WHERE rn = 1)
