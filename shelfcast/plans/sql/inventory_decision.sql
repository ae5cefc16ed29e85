SELECT sku_id, week_start,
       CASE WHEN reorder_priority IN ('CRITICAL', 'HIGH') THEN 'URGENT REORDER'
            WHEN reorder_priority = 'MEDIUM' THEN 'MONITOR AND PLAN REORDER'
            WHEN reorder_priority = 'LOW' THEN 'PLAN REORDER'
            WHEN markdown_clear_priority = 'HIGH' THEN 'PRIORITISE MARKDOWN / CLEARANCE'
            WHEN markdown_clear_priority = 'MEDIUM' THEN 'CONSIDER PROMOTIONAL PRICING'
            WHEN markdown_clear_priority = 'LOW' THEN 'CONSIDER MARKDOWN'
            ELSE 'NO IMMEDIATE ACTION' END AS recommended_action,
       CASE WHEN reorder_priority = 'CRITICAL' THEN 'URGENT REORDER'
            WHEN reorder_priority = 'HIGH' THEN 'REORDER'
            WHEN reorder_priority = 'MEDIUM' THEN 'PLAN REORDER'
            WHEN markdown_clear_priority = 'HIGH' THEN 'CLEAR INVENTORY'
            WHEN markdown_clear_priority = 'MEDIUM' THEN 'MARKDOWN'
            WHEN markdown_clear_priority = 'LOW' THEN 'CONSIDER MARKDOWN'
            ELSE 'HOLD / MONITOR' END AS final_inventory_decision
FROM risk_table
