-- Supply risk per SKU from the daily rows (shared step).
per AS (
  SELECT sku_id,
         greatest(arg_max(coalesce(on_hand_units, 0.0), (date, loaded_at, units_sold, unit_price, revenue, promotion)), 0.0) AS i,
         greatest(avg(units_sold), 0.0) AS d, greatest(avg(unit_price), 0.0) AS price
  FROM daily GROUP BY sku_id
), dos AS (
  SELECT *, CASE WHEN d = 0 THEN 'Infinity'::DOUBLE ELSE i / d END AS days FROM per
), sc AS (
  SELECT *, CAST(CASE WHEN days <= 3 THEN 1.0 WHEN days <= 7 THEN 0.75 WHEN days <= 14 THEN 0.40 ELSE 0.10 END AS DOUBLE) AS so,
            CAST(CASE WHEN days >= 8 THEN 1.0 WHEN days >= 6 THEN 0.75 WHEN days >= 4 THEN 0.40 ELSE 0.10 END AS DOUBLE) AS os
  FROM dos
), lv AS (
  SELECT *, CASE WHEN so >= 0.75 OR os >= 0.75 THEN 'HIGH' WHEN so >= 0.40 OR os >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS lvl,
            CASE WHEN so > os THEN 'STOCKOUT' WHEN os > so THEN 'OVERSTOCK' ELSE 'BALANCED' END AS prim
  FROM sc
),
supply AS (
SELECT sku_id, i AS current_inventory, d AS average_daily_demand, price AS average_unit_price,
       days AS days_of_supply, so AS stockout_risk_score, os AS overstock_risk_score, lvl AS risk_level,
       prim AS primary_risk,
       CASE WHEN prim = 'STOCKOUT' AND lvl = 'HIGH' THEN 'URGENTLY REPLENISH STOCK'
            WHEN prim = 'STOCKOUT' AND lvl = 'MEDIUM' THEN 'PLAN REPLENISHMENT'
            WHEN prim = 'OVERSTOCK' AND lvl = 'HIGH' THEN 'REDUCE INVENTORY / PROMOTE'
            WHEN prim = 'OVERSTOCK' AND lvl = 'MEDIUM' THEN 'MONITOR INVENTORY'
            ELSE 'NORMAL MONITORING' END AS recommended_action,
       round_even(d * price * 7 * so * 100, 0) / 100 AS sales_at_risk,
       round_even(i * price * 100, 0) / 100 AS capital_locked
FROM lv
)
