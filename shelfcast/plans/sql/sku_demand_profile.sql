SELECT sku_id, greatest(quantile_cont(units_sold, 0.5), 1.0) AS median_units,
       quantile_cont(unit_price, 0.5) AS median_price
FROM clean_sales GROUP BY sku_id
