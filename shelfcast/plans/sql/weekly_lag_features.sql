SELECT sku_id, week_start, weekly_units_sold,
       lag(weekly_units_sold, 1) OVER w AS lag_1, lag(weekly_units_sold, 2) OVER w AS lag_2,
       lag(weekly_units_sold, 3) OVER w AS lag_3, lag(weekly_units_sold, 4) OVER w AS lag_4,
       lag(weekly_units_sold, 8) OVER w AS lag_8, lag(weekly_units_sold, 12) OVER w AS lag_12,
       lag(weekly_units_sold, 13) OVER w AS lag_13, lag(weekly_units_sold, 26) OVER w AS lag_26,
       lag(weekly_units_sold, 52) OVER w AS lag_52,
       CASE WHEN count(weekly_units_sold) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) >= 2
            THEN avg(weekly_units_sold) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS rolling_mean_4,
       CASE WHEN count(weekly_units_sold) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) >= 3
            THEN avg(weekly_units_sold) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) END AS rolling_mean_8,
       CASE WHEN count(weekly_units_sold) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) >= 4
            THEN avg(weekly_units_sold) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS rolling_mean_12,
       CASE WHEN count(weekly_units_sold) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) >= 2
            THEN stddev_samp(weekly_units_sold) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS rolling_std_4,
       lag(weekly_units_sold, 52) OVER w AS seasonal_lag_52
FROM panel
WINDOW w AS (PARTITION BY sku_id ORDER BY week_start)
