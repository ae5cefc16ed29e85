, last AS (SELECT sku_id, max(week_start) AS lw FROM panel GROUP BY sku_id),
steps AS (SELECT sku_id, s::INTEGER AS step, (lw + INTERVAL (7 * s) DAY)::DATE AS week_start
          FROM last, range(1, 7) t(s))
SELECT st.sku_id, st.step, st.week_start, p.weekly_units_sold AS forecast
FROM steps st LEFT JOIN panel p ON p.sku_id = st.sku_id AND p.week_start = st.week_start - INTERVAL 364 DAY
