SELECT s.*, a.date AS snapshot_date, a.on_hand_units, a.on_order_units, a.lead_time_days
FROM clean_sales s ASOF LEFT JOIN clean_snaps a ON s.sku_id = a.sku_id AND s.date >= a.date
