SELECT count(*) AS row_count, 7 AS column_count, min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT date) AS distinct_days, count(DISTINCT date_trunc('week', date)) AS distinct_weeks,
       count(DISTINCT sku_id) AS distinct_skus
FROM clean_sales
