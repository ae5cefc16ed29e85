SELECT sku_id, week_start, row_number() OVER (ORDER BY risk_score DESC, sku_id, week_start)::INTEGER AS rank,
       risk_score, risk_level,
       CASE reorder_priority WHEN 'CRITICAL' THEN 'URGENT REORDER' WHEN 'HIGH' THEN 'REORDER' WHEN 'MEDIUM' THEN 'PLAN REORDER'
            ELSE (CASE markdown_clear_priority WHEN 'HIGH' THEN 'CLEAR INVENTORY' WHEN 'MEDIUM' THEN 'MARKDOWN'
                  WHEN 'LOW' THEN 'CONSIDER MARKDOWN' ELSE 'HOLD / MONITOR' END) END AS final_inventory_decision
FROM risk_table ORDER BY risk_score DESC, sku_id, week_start LIMIT 20
