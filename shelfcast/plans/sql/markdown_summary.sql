, lst AS (SELECT * FROM risk_table WHERE markdown_clear_priority <> 'NONE' AND excess_inventory_units > 0 AND risk_level <> 'HIGH')
SELECT count(*) AS records, coalesce(sum(excess_inventory_units), 0.0) AS total_excess_units,
       count(*) FILTER (WHERE markdown_clear_priority = 'HIGH') AS high,
       count(*) FILTER (WHERE markdown_clear_priority = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE markdown_clear_priority = 'LOW') AS low,
       CASE WHEN count(*) FILTER (WHERE markdown_clear_priority = 'HIGH') > 0 THEN 'HIGH'
            WHEN count(*) FILTER (WHERE markdown_clear_priority = 'MEDIUM') > 0 THEN 'MEDIUM'
            WHEN count(*) FILTER (WHERE markdown_clear_priority = 'LOW') > 0 THEN 'LOW' ELSE 'NONE' END AS alert
FROM lst
