SELECT sku_id, week_start, excess_inventory_units,
       CASE WHEN lead_time_demand + safety_level > 0
            THEN round_even(least(greatest(100.0 * excess_inventory_units / (lead_time_demand + safety_level), 0.0), 100.0) * 100, 0) / 100
            ELSE 0.0 END AS excess_inventory_ratio
FROM risk_table
