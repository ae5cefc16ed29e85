, r AS (
  SELECT date, sku_id, loaded_at, units_sold, on_hand_units,
         avg(units_sold) OVER (PARTITION BY sku_id ORDER BY date, loaded_at, units_sold, unit_price, revenue, promotion
                               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_demand
  FROM daily
), g AS (SELECT *, CASE WHEN on_hand_units IS NULL THEN NULL ELSE abs(rolling_demand - on_hand_units) END AS risk_gap FROM r),
m AS (SELECT greatest(coalesce(max(risk_gap), 0), 1) AS mx FROM g)
SELECT date, sku_id, loaded_at, units_sold, on_hand_units, rolling_demand, risk_gap,
       round_even(risk_gap / mx * 100 * 100, 0) / 100 AS rolling_risk_score,
       CASE WHEN round_even(risk_gap / mx * 100 * 100, 0) / 100 >= 70 THEN 'High'
            WHEN round_even(risk_gap / mx * 100 * 100, 0) / 100 >= 40 THEN 'Medium' ELSE 'Low' END AS rolling_risk_level
FROM g, m
