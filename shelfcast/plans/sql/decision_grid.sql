SELECT *, CASE WHEN primary_risk = 'OVERSTOCK' AND overstock_risk_score >= 0.75 THEN 'Markdown / Clear'
               WHEN primary_risk = 'STOCKOUT' AND stockout_risk_score >= 0.75 THEN 'Reorder Now'
               WHEN stockout_risk_score >= 0.40 OR overstock_risk_score >= 0.40 THEN 'Watch / Volatile'
               ELSE 'Healthy' END AS decision_quadrant,
          CASE WHEN primary_risk = 'OVERSTOCK' AND overstock_risk_score >= 0.75 THEN 'Run discount / clearance promotion'
               WHEN primary_risk = 'STOCKOUT' AND stockout_risk_score >= 0.75 THEN 'Urgently replenish stock'
               WHEN stockout_risk_score >= 0.40 OR overstock_risk_score >= 0.40 THEN 'Monitor demand and inventory closely'
               ELSE 'Maintain current inventory' END AS decision_action
FROM supply
