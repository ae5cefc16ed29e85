WITH w AS (
  SELECT position_id, coalesce(on_hand_units, 0) AS oh, coalesce(on_order_units, 0) AS oo,
         coalesce(selling_price, 0) AS price, coalesce(unit_cost, 0.7 * coalesce(selling_price, 0)) AS cost,
         greatest(coalesce(forecast_units, 0), 0) AS f,
         list_filter([week_1_forecast, week_2_forecast, week_3_forecast, week_4_forecast,
                      week_5_forecast, week_6_forecast, week_7_forecast, week_8_forecast], lambda x: x IS NOT NULL) AS v
  FROM whatif_positions
), s AS (
  SELECT *, list_transform(CASE WHEN len(v) >= 2 THEN list_concat(v, list_resize([v[-1]], 8 - len(v), v[-1]))
                                ELSE list_resize([f / 8.0], 8, f / 8.0) END, lambda x: greatest(x, 0)) AS weeks
  FROM w
), g AS (
  SELECT s.position_id, sc.scenario_id, oh, oo, price, cost, coalesce(sc.safety_stock, 0) AS safety,
         list_sum(weeks[1:sc.lead_time_weeks]) AS d, list_sum(weeks[1:sc.forward_window_weeks]) AS win
  FROM s CROSS JOIN whatif_scenarios sc
), r AS (
  SELECT *, greatest(d + safety - (oh + oo), 0) AS short, greatest(oh - win, 0) AS over FROM g
), t AS (
  SELECT *, least(greatest(100.0 * (short / greatest(d, 1)), 0), 100) AS so,
            least(greatest(100.0 * (over / greatest(win, 1)), 0), 100) AS os FROM r
)
SELECT position_id, scenario_id, d AS lead_time_demand, win AS window_demand, short AS shortage_units,
       over AS excess_units, so AS stockout_score, os AS overstock_score, greatest(so, os) AS risk_score,
       CASE WHEN greatest(so, os) >= 70 THEN 'HIGH' WHEN greatest(so, os) >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN so >= 70 AND os < 70 THEN 'REORDER NOW' WHEN os >= 70 AND so < 70 THEN 'MARKDOWN / CLEAR'
            WHEN so >= 70 AND os >= 70 THEN 'WATCH / VOLATILE' WHEN greatest(so, os) >= 40 THEN 'MONITOR' ELSE 'HEALTHY' END AS decision,
       CASE WHEN so >= 70 AND os < 70 THEN short WHEN os >= 70 AND so < 70 THEN over ELSE 0.0 END AS priority_units,
       greatest(short * price, over * cost) AS value_at_stake
FROM t
