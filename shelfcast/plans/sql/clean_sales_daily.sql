SELECT date, sku_id, units_sold, unit_price, promotion, revenue, loaded_at FROM clean_sales
