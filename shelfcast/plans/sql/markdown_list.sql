SELECT sku_id, week_start,
       row_number() OVER (ORDER BY CASE markdown_clear_priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END,
                                   markdown_clear_score DESC, excess_inventory_units DESC, sku_id, week_start) AS list_rank,
       markdown_clear_priority, markdown_clear_score, excess_inventory_units,
       CASE markdown_clear_priority WHEN 'HIGH' THEN 30 WHEN 'MEDIUM' THEN 20 WHEN 'LOW' THEN 10 ELSE 0 END AS markdown_discount_percent,
       CASE WHEN risk_level = 'HIGH' THEN 'High risk inventory - do not markdown'
            WHEN inventory_coverage_weeks >= 24 THEN 'Very high inventory coverage'
            WHEN inventory_coverage_weeks >= 12 AND excess_inventory_units > 0 THEN 'High coverage with excess inventory'
            WHEN excess_inventory_units > 0 AND forecast_weekly_demand < available_inventory THEN 'Inventory exceeds forecast demand'
            ELSE 'No significant markdown requirement' END AS markdown_clear_reason
FROM risk_table
WHERE markdown_clear_priority <> 'NONE' AND excess_inventory_units > 0 AND risk_level <> 'HIGH'
