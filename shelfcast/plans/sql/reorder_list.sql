SELECT sku_id, week_start,
       row_number() OVER (ORDER BY CASE reorder_priority WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3
                                   WHEN 'LOW' THEN 4 ELSE 5 END, risk_score DESC, reorder_quantity DESC, sku_id, week_start) AS list_rank,
       reorder_priority, risk_score, reorder_quantity, available_inventory, forecast_weekly_demand,
       CASE reorder_priority WHEN 'CRITICAL' THEN 'URGENT REORDER' WHEN 'HIGH' THEN 'REORDER' WHEN 'MEDIUM' THEN 'PLAN REORDER'
            ELSE (CASE markdown_clear_priority WHEN 'HIGH' THEN 'CLEAR INVENTORY' WHEN 'MEDIUM' THEN 'MARKDOWN'
                  WHEN 'LOW' THEN 'CONSIDER MARKDOWN' ELSE 'HOLD / MONITOR' END) END AS final_inventory_decision
FROM risk_table WHERE reorder_quantity > 0 OR reorder_priority <> 'NONE'
