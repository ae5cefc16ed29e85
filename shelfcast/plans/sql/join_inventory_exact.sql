SELECT s.*, a.on_hand_units, a.on_order_units, a.lead_time_days, a.reorder_point
FROM clean_sales s LEFT JOIN clean_snaps a ON s.sku_id = a.sku_id AND s.date = a.date
