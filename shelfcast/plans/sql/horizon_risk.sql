, latest AS (SELECT sku_id, arg_max(run_id, (issued_at, run_id)) AS run_id FROM log GROUP BY sku_id),
per AS (
  SELECT l.sku_id, l.run_id, sum(predicted_demand) AS f, count(*) AS weeks,
         coalesce(max(CASE WHEN forecast_week = 1 THEN coalesce(on_hand_units, 0) END), 0) AS i,
         coalesce(max(CASE WHEN forecast_week = 1 THEN coalesce(on_order_units, 0) END), 0) AS o,
         coalesce(sum(CASE WHEN forecast_week <= 1 THEN predicted_demand END), 0) AS ld
  FROM log l JOIN latest USING (sku_id, run_id) GROUP BY l.sku_id, l.run_id
), price AS (
  SELECT sku_id, arg_max(list_price, week_start) FILTER (WHERE list_price IS NOT NULL) AS lp FROM panel GROUP BY sku_id
), d AS (
  SELECT per.*, coalesce(price.lp, 0.0) AS pr, f / (7.0 * weeks) AS dd FROM per LEFT JOIN price USING (sku_id)
), s AS (
  SELECT *, CASE WHEN dd = 0 THEN NULL ELSE i / dd END AS dos,
         CASE WHEN dd = 0 THEN 'Infinity'::DOUBLE ELSE i / dd END AS x FROM d
), t AS (
  SELECT *, CAST(CASE WHEN x <= 3 THEN 1.0 WHEN x <= 7 THEN 0.75 WHEN x <= 14 THEN 0.40 ELSE 0.10 END AS DOUBLE) AS so,
            CAST(CASE WHEN x >= 90 THEN 1.0 WHEN x >= 60 THEN 0.75 WHEN x >= 30 THEN 0.40 ELSE 0.10 END AS DOUBLE) AS os
  FROM s
), u AS (
  SELECT *, CASE WHEN so >= 0.75 OR os >= 0.75 THEN 'HIGH' WHEN so >= 0.40 OR os >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS lvl,
            CASE WHEN so > os THEN 'STOCKOUT' WHEN os > so THEN 'OVERSTOCK' ELSE 'BALANCED' END AS prim
  FROM t
)
SELECT sku_id, run_id, round_even(dos * 100, 0) / 100 AS days_of_supply, so AS stockout_risk_score,
       os AS overstock_risk_score, round_even(greatest(so, os) * 100.0 * 100, 0) / 100 AS risk_score,
       lvl AS risk_level, prim AS primary_risk, round_even(ld * 100, 0) / 100 AS lead_time_demand,
       round_even(greatest(ld - (i + o), 0) * pr * 100, 0) / 100 AS sales_at_risk,
       round_even(greatest(i - f, 0) * pr * 100, 0) / 100 AS locked_capital,
       CASE WHEN prim = 'STOCKOUT' AND lvl = 'HIGH' THEN 'URGENTLY REPLENISH STOCK'
            WHEN prim = 'STOCKOUT' AND lvl = 'MEDIUM' THEN 'PLAN REPLENISHMENT'
            WHEN prim = 'OVERSTOCK' AND lvl = 'HIGH' THEN 'REDUCE INVENTORY / PROMOTE'
            WHEN prim = 'OVERSTOCK' AND lvl = 'MEDIUM' THEN 'MONITOR INVENTORY'
            ELSE 'NORMAL MONITORING' END AS recommendation
FROM u
