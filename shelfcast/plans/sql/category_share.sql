, c AS (
  SELECT coalesce(m.category, 'UNKNOWN') AS category, sum(s.units_sold) AS units_sold
  FROM clean_sales s LEFT JOIN clean_master m ON m.sku_id = s.sku_id GROUP BY 1
)
SELECT category, units_sold,
       CASE WHEN sum(units_sold) OVER () <> 0 THEN units_sold * 100.0 / sum(units_sold) OVER () END AS share_pct,
       row_number() OVER (ORDER BY units_sold DESC, category)::INTEGER AS rank
FROM c
