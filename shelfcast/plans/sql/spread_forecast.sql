WITH w AS (
  SELECT position_id, greatest(coalesce(forecast_units, 0), 0) AS f,
         list_filter([week_1_forecast, week_2_forecast, week_3_forecast, week_4_forecast,
                      week_5_forecast, week_6_forecast, week_7_forecast, week_8_forecast], lambda x: x IS NOT NULL) AS v
  FROM whatif_positions
), s AS (
  SELECT position_id,
         CASE WHEN len(v) >= 2 THEN list_concat(v, list_resize([v[-1]], 8 - len(v), v[-1]))
              ELSE list_resize([f / 8.0], 8, f / 8.0) END AS weeks
  FROM w
)
SELECT position_id, i::INTEGER AS week, greatest(weeks[i], 0) AS forecast
FROM s, range(1, 9) t(i)
