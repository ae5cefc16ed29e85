(SELECT sku_id, week_start, 'no_stock' AS sample, row_number() OVER (ORDER BY sku_id, week_start)::INTEGER AS seq,
        available_inventory, forecast_weekly_demand, risk_score
 FROM risk_table WHERE available_inventory = 0 ORDER BY sku_id, week_start LIMIT 30)
UNION ALL
(SELECT sku_id, week_start, 'with_stock', row_number() OVER (ORDER BY sku_id, week_start)::INTEGER,
        available_inventory, forecast_weekly_demand, risk_score
 FROM risk_table WHERE available_inventory > 0 ORDER BY sku_id, week_start LIMIT 20)
