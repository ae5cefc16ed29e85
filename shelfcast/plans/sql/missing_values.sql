WITH n AS (SELECT count(*) AS rows FROM sales_daily),
m AS (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS missing_count FROM sales_daily
  UNION ALL SELECT 'sku_id', count(*) FILTER (WHERE sku_id IS NULL) FROM sales_daily
  UNION ALL SELECT 'units_sold', count(*) FILTER (WHERE units_sold IS NULL OR isnan(units_sold)) FROM sales_daily
  UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) FROM sales_daily
  UNION ALL SELECT 'promotion', count(*) FILTER (WHERE promotion IS NULL) FROM sales_daily
  UNION ALL SELECT 'revenue', count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) FROM sales_daily
  UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM sales_daily
)
SELECT column_name, missing_count,
       CASE WHEN rows > 0 THEN round_even(missing_count * 100.0 / rows * 100, 0) / 100 ELSE 0.0 END AS missing_pct,
       row_number() OVER (ORDER BY missing_count DESC, column_name)::INTEGER AS rank
FROM m, n
