SELECT sku_id, row_number() OVER (ORDER BY sales_at_risk DESC, sku_id)::INTEGER AS rank, sales_at_risk, primary_risk
FROM supply WHERE risk_level = 'HIGH' ORDER BY sales_at_risk DESC, sku_id LIMIT 10
