SELECT sku_id, week_start, lead_time_demand + safety_level AS target_inventory_level, reorder_quantity, reorder_priority
FROM risk_table
