SELECT 'sales_daily' AS table_name, (SELECT count(*) FROM sales_daily) AS rows,
       (SELECT count(*) FROM sales_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_daily)) AS duplicate_rows
UNION ALL
SELECT 'inventory_snapshots', (SELECT count(*) FROM inventory_snapshots),
       (SELECT count(*) FROM inventory_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_snapshots))
UNION ALL
SELECT 'sku_master', (SELECT count(*) FROM sku_master),
       (SELECT count(*) FROM sku_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sku_master))
UNION ALL
SELECT 'calendar', (SELECT count(*) FROM calendar),
       (SELECT count(*) FROM calendar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar))
