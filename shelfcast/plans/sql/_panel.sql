-- Cleaned master, first-sent snapshots, as-of stock per sale, and the weekly panel.
clean_master AS (
  SELECT sku_id, product_name, category, list_price, reorder_point FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY list_price, product_name, category) AS rn
    FROM (
      SELECT nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
             coalesce(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), 'Unknown') AS product_name,
             coalesce(upper(nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '')), 'UNKNOWN') AS category,
             greatest(coalesce(CASE WHEN isnan(list_price) THEN NULL ELSE list_price END, 0), 0) AS list_price,
             greatest(coalesce(CASE WHEN isnan(reorder_point) THEN NULL ELSE reorder_point END, 0), 0) AS reorder_point
      FROM sku_master) m
    WHERE sku_id IS NOT NULL) z
  WHERE rn = 1
),
clean_snaps AS (
  SELECT sku_id, date, on_hand_units, on_order_units, lead_time_days, reorder_point FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id, date ORDER BY loaded_at,
             on_hand_units DESC NULLS LAST, on_order_units DESC NULLS LAST,
             lead_time_days DESC NULLS LAST, reorder_point DESC NULLS LAST,
             safety_level DESC NULLS LAST) AS rn
    FROM (
      SELECT coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                      try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'),
                      try_strptime(t, '%d-%m-%y'), try_strptime(t, '%d/%m/%y'))::DATE AS date,
             nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
             greatest(coalesce(CASE WHEN isnan(on_hand_units) THEN NULL ELSE on_hand_units END, 0), 0) AS on_hand_units,
             greatest(coalesce(CASE WHEN isnan(on_order_units) THEN NULL ELSE on_order_units END, 0), 0) AS on_order_units,
             greatest(coalesce(CASE WHEN isnan(lead_time_days) THEN NULL ELSE lead_time_days END, 0), 0) AS lead_time_days,
             greatest(coalesce(CASE WHEN isnan(reorder_point) THEN NULL ELSE reorder_point END, 0), 0) AS reorder_point,
             CASE WHEN isnan(safety_level) THEN NULL ELSE safety_level END AS safety_level,
             loaded_at
      FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM inventory_snapshots) r) q
    WHERE sku_id IS NOT NULL AND date IS NOT NULL) z
  WHERE rn = 1
),
daily AS (
  SELECT s.*, m.product_name, m.category, m.list_price,
         coalesce(a.reorder_point, m.reorder_point) AS reorder_point,
         a.on_hand_units, a.on_order_units, a.lead_time_days,
         date_trunc('week', s.date)::DATE AS week_start
  FROM clean_sales s
  LEFT JOIN clean_master m ON s.sku_id = m.sku_id
  ASOF LEFT JOIN clean_snaps a ON s.sku_id = a.sku_id AND s.date >= a.date
),
panel AS (
  SELECT sku_id, week_start, sum(units_sold) AS weekly_units_sold,
         arg_max(product_name, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE product_name IS NOT NULL) AS product_name,
         arg_max(category, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE category IS NOT NULL) AS category,
         arg_max(list_price, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE list_price IS NOT NULL) AS list_price,
         arg_max(reorder_point, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE reorder_point IS NOT NULL) AS reorder_point,
         arg_max(on_hand_units, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE on_hand_units IS NOT NULL) AS on_hand_units,
         arg_max(on_order_units, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE on_order_units IS NOT NULL) AS on_order_units,
         arg_max(lead_time_days, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE lead_time_days IS NOT NULL) AS lead_time_days,
         arg_max(promotion, (date, loaded_at, units_sold, unit_price, revenue, promotion)) FILTER (WHERE promotion IS NOT NULL) AS promotion
  FROM daily GROUP BY sku_id, week_start
)
