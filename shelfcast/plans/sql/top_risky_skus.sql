SELECT sku_id, row_number() OVER (ORDER BY CASE risk_level WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 99 END,
                                  stockout_risk_score DESC, overstock_risk_score DESC, sales_at_risk DESC, sku_id)::INTEGER AS rank,
       risk_level, stockout_risk_score, overstock_risk_score, sales_at_risk
FROM supply
ORDER BY CASE risk_level WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 99 END,
         stockout_risk_score DESC, overstock_risk_score DESC, sales_at_risk DESC, sku_id
LIMIT 10
