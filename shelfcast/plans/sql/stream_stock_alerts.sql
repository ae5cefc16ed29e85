-- Every stock count once, with the last forecast issued for its week before it was loaded.
, counts AS (
  SELECT DISTINCT * FROM (
    SELECT coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                    try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'))::DATE AS date,
           nullif(regexp_replace(regexp_replace(CAST(sku_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', ''), '') AS sku_id,
           greatest(on_hand_units, 0) AS on_hand_units,
           greatest(coalesce(CASE WHEN isnan(on_order_units) THEN NULL ELSE on_order_units END, 0), 0) AS on_order_units,
           greatest(coalesce(CASE WHEN isnan(lead_time_days) THEN NULL ELSE lead_time_days END, 0), 0) AS lt,
           greatest(coalesce(CASE WHEN isnan(reorder_point) THEN NULL ELSE reorder_point END, 0), 0) AS reorder_point,
           safety_level, loaded_at
    FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM inventory_snapshots) r
    WHERE on_hand_units IS NOT NULL AND NOT isnan(on_hand_units)) q
  WHERE sku_id IS NOT NULL AND date IS NOT NULL),
judged AS (
  SELECT c.*, least(greatest(CASE WHEN lt = 0 THEN 14 ELSE lt END, 1), 365) AS lead_time_days,
         (SELECT arg_max({'run_id': l.run_id, 'f': l.predicted_demand}, (l.issued_at, l.run_id)) FROM log l
          WHERE l.sku_id = c.sku_id AND l.wk = date_trunc('week', c.date) AND l.issued_at <= c.loaded_at) AS run
  FROM counts c),
projected AS (SELECT *, run.f AS f, on_hand_units + on_order_units AS a, on_hand_units + on_order_units - run.f * lead_time_days / 7 AS p FROM judged)
SELECT sku_id, date, loaded_at, on_hand_units, on_order_units, lead_time_days, run.run_id, f, p,
       CASE WHEN p <= 0 THEN 'STOCKOUT RISK' ELSE 'LOW COVERAGE' END AS status
FROM projected WHERE run IS NOT NULL AND (p <= 0 OR a / greatest(f, 0.01) <= 4)
