SELECT sku_id, week_start, forecast_weekly_demand, lead_time_days, reorder_point, safety_level,
       available_inventory, lead_time_demand, projected_inventory, projected_inventory - safety_level AS risk_gap,
       inventory_coverage_weeks
FROM risk_table
