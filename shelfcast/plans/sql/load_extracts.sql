SELECT 'sales_daily' AS table_name, (SELECT count(*) FROM sales_daily) AS rows_read, '' AS missing_columns
UNION ALL SELECT 'inventory_snapshots', (SELECT count(*) FROM inventory_snapshots), ''
UNION ALL SELECT 'sku_master', (SELECT count(*) FROM sku_master), ''
UNION ALL SELECT 'calendar', (SELECT count(*) FROM calendar), ''
