, per AS (SELECT sku_id, count(DISTINCT week_start) AS n FROM panel GROUP BY sku_id)
SELECT count(*) AS sku_count, min(n) AS min_weeks, quantile_cont(n, 0.5)::DOUBLE AS median_weeks,
       max(n) AS max_weeks, count(*) FILTER (WHERE n >= 52) AS skus_ok, count(*) FILTER (WHERE n < 52) AS skus_short
FROM per
