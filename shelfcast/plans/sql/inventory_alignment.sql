WITH log AS (SELECT DISTINCT * FROM forecast_log),
latest AS (SELECT sku_id, arg_max(run_id, (issued_at, run_id)) AS run_id FROM log GROUP BY sku_id),
per AS (
  SELECT l.sku_id, l.run_id, sum(predicted_demand) AS horizon_demand,
         coalesce(max(CASE WHEN forecast_week = 1 THEN coalesce(on_hand_units, 0) + coalesce(on_order_units, 0) END), 0) AS available
  FROM log l JOIN latest USING (sku_id, run_id) GROUP BY l.sku_id, l.run_id)
SELECT sku_id, run_id, horizon_demand, available,
       CASE WHEN horizon_demand > available THEN 'REPLENISH'
            WHEN available > 1.5 * horizon_demand THEN 'OVERSTOCK' ELSE 'ALIGNED' END AS verdict
FROM per
