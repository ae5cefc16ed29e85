SELECT sku_id, week_start, weekly_units_sold, product_name, category, list_price, reorder_point,
       on_hand_units, on_order_units, lead_time_days, promotion
FROM panel
