, x AS (
  SELECT d.date, d.sku_id, loaded_at, units_sold,
         year(d.date)::INTEGER AS year, month(d.date)::INTEGER AS month, weekofyear(d.date)::INTEGER AS week,
         day(d.date)::INTEGER AS day, (isodow(d.date) - 1)::INTEGER AS weekday, quarter(d.date)::INTEGER AS quarter,
         CASE WHEN isodow(d.date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         lag(units_sold, 1) OVER w AS lag_1, lag(units_sold, 7) OVER w AS lag_7, lag(units_sold, 14) OVER w AS lag_14,
         avg(units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
         avg(units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_mean_30,
         stddev_samp(units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
         list_price - unit_price AS price_gap,
         CASE WHEN list_price <> 0 THEN (list_price - unit_price) / list_price * 100.0 END AS price_gap_pct,
         units_sold * unit_price AS line_sales, on_hand_units + on_order_units AS total_inventory,
         on_hand_units - reorder_point AS inventory_gap
  FROM daily d
  WINDOW w AS (PARTITION BY d.sku_id ORDER BY d.date, loaded_at, units_sold, unit_price, revenue, promotion)
)
SELECT date, sku_id, loaded_at, units_sold, year, month, week, day, weekday, quarter, is_weekend,
       coalesce(lag_1, 0.0) AS lag_1, coalesce(lag_7, 0.0) AS lag_7, coalesce(lag_14, 0.0) AS lag_14,
       coalesce(rolling_mean_7, 0.0) AS rolling_mean_7, coalesce(rolling_mean_30, 0.0) AS rolling_mean_30,
       CASE WHEN rolling_std_7 IS NULL OR isnan(rolling_std_7) THEN 0.0 ELSE rolling_std_7 END AS rolling_std_7,
       coalesce(price_gap, 0.0) AS price_gap, coalesce(price_gap_pct, 0.0) AS price_gap_pct,
       coalesce(line_sales, 0.0) AS line_sales, coalesce(total_inventory, 0.0) AS total_inventory,
       coalesce(inventory_gap, 0.0) AS inventory_gap
FROM x WHERE units_sold IS NOT NULL AND units_sold >= 0
