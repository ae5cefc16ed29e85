SELECT position_id, sku_id, category, forecast_units, stockout_pct, overstock_pct, rs AS risk_score,
       CASE WHEN rs >= 70 THEN 'HIGH' WHEN rs >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM screen
