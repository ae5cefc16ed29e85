SELECT 'category' AS column_name, category AS value, count(*) AS count FROM sku_master GROUP BY category
UNION ALL
SELECT 'subcategory', subcategory, count(*) FROM sku_master GROUP BY subcategory
