, g AS (SELECT sku_id, week_start, count(*) AS n FROM panel GROUP BY ALL)
SELECT (SELECT count(*) FROM panel) AS row_count,
       (SELECT count(*) FROM panel WHERE week_start IS NULL) AS bad_dates,
       (SELECT count(*) FROM panel WHERE weekly_units_sold IS NULL OR isnan(weekly_units_sold) OR weekly_units_sold < 0) AS bad_demand,
       (SELECT coalesce(sum(n), 0) FROM g WHERE n >= 2) AS repeated_rows,
       (SELECT count(*) FROM panel WHERE week_start IS NULL) = 0
       AND (SELECT count(*) FROM panel WHERE weekly_units_sold IS NULL OR isnan(weekly_units_sold) OR weekly_units_sold < 0) = 0
       AND (SELECT coalesce(sum(n), 0) FROM g WHERE n >= 2) = 0 AS passed
