SELECT sku_id, (row_number() OVER (ORDER BY sku_id COLLATE "C") - 1)::INTEGER AS sku_code
FROM (SELECT DISTINCT sku_id FROM panel WHERE sku_id IS NOT NULL) s
