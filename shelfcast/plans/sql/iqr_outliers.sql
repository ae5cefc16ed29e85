-- Box statistics with exact quartiles and rows strictly outside the 1.5 IQR fences.
, m AS (
  SELECT 'units_sold' AS column_name, units_sold AS v FROM clean_sales
  UNION ALL SELECT 'unit_price', unit_price FROM clean_sales
  UNION ALL SELECT 'revenue', revenue FROM clean_sales
), q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM m GROUP BY column_name
)
SELECT q.column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outlier_rows,
       count(*) AS rows
FROM q JOIN m USING (column_name) GROUP BY q.column_name, q1, q3
