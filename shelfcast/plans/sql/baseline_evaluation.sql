, n AS (
  SELECT weekly_units_sold AS y,
         CASE WHEN l IS NULL THEN NULL ELSE greatest(l, 0) END AS f
  FROM (SELECT *, lag(weekly_units_sold, 52) OVER (PARTITION BY sku_id ORDER BY week_start) AS l FROM panel) z
)
SELECT count(*) AS total_rows, count(f) AS scored_rows, count(*) - count(f) AS unscored_rows,
       CASE WHEN sum(abs(y)) FILTER (WHERE f IS NOT NULL) <> 0
            THEN sum(abs(y - f)) FILTER (WHERE f IS NOT NULL) * 100.0 / sum(abs(y)) FILTER (WHERE f IS NOT NULL) END AS wape
FROM n
