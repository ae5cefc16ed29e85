-- The composite weekly risk table over the panel with the seasonal-naive fallback forecast.
risk_f AS (
  SELECT p.*, CASE WHEN q.weekly_units_sold IS NULL THEN p.weekly_units_sold ELSE greatest(q.weekly_units_sold, 0) END AS f
  FROM panel p LEFT JOIN panel q ON q.sku_id = p.sku_id AND q.week_start = p.week_start - INTERVAL 364 DAY
), risk_a AS (
  SELECT sku_id, week_start, f,
         least(greatest(coalesce(lead_time_days, 14.0), 1.0), 365.0) AS lt,
         coalesce(reorder_point, 0.0) AS rp,
         CASE WHEN coalesce(reorder_point, 0.0) > 0 THEN reorder_point ELSE 0.0 END AS s,
         greatest(coalesce(on_hand_units, 0.0) + coalesce(on_order_units, 0.0), 0.0) AS a
  FROM risk_f
), risk_b AS (SELECT *, f * lt / 7.0 AS d FROM risk_a),
risk_c AS (SELECT *, a - d AS p, least(greatest(a / greatest(f, 0.01), 0.0), 999.0) AS c FROM risk_b),
risk_d AS (
  SELECT *, round_even(least(greatest(
      0.30 * (CASE WHEN d > 0 THEN least(greatest((d - a) / d * 100.0, 0.0), 100.0) ELSE 0.0 END)
    + 0.20 * least(greatest((8.0 - c) / 8.0 * 100.0, 0.0), 100.0)
    + 0.15 * (CASE WHEN s > 0 THEN least(greatest((s - p) / s * 100.0, 0.0), 100.0) ELSE 0.0 END)
    + 0.15 * (CASE WHEN a > 0 THEN least(greatest(f / a * 100.0, 0.0), 100.0) ELSE 100.0 END)
    + 0.10 * least(greatest((lt - 7.0) / 30.0 * 100.0, 0.0), 100.0)
    + 0.10 * (CASE WHEN rp > 0 THEN least(greatest((rp - a) / rp * 100.0, 0.0), 100.0) ELSE 0.0 END)
    + (CASE WHEN d > 0 THEN least(greatest(-p, 0.0) / d * 15.0, 15.0) ELSE 0.0 END), 0.0), 100.0) * 100.0, 0) / 100.0 AS r,
    d + s AS t
  FROM risk_c
), risk_e AS (
  SELECT *, CASE WHEN r >= 70 THEN 'HIGH' WHEN r >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS lvl,
         ceil(greatest(t - a, 0.0))::BIGINT AS q, greatest(a - t, 0.0) AS x,
         CASE WHEN t > 0 THEN round_even(least(greatest(100.0 * greatest(a - t, 0.0) / t, 0.0), 100.0) * 100, 0) / 100 ELSE 0.0 END AS xr,
         CASE WHEN a > 0 THEN least(greatest(100.0 - f / a * 100.0, 0.0), 100.0) ELSE 0.0 END AS slow
  FROM risk_d
), risk AS (
  SELECT sku_id, week_start, f AS forecast_weekly_demand, lt AS lead_time_days, rp AS reorder_point,
         a AS available_inventory,
         d AS lead_time_demand, p AS projected_inventory, s AS safety_level, c AS inventory_coverage_weeks,
         r AS risk_score, lvl AS risk_level, q AS reorder_quantity, x AS excess_inventory_units,
         CASE WHEN p <= 0 OR c <= 4 THEN 'YES' ELSE 'NO' END AS stockout_flag,
         CASE WHEN q > 0 THEN (CASE WHEN r >= 80 THEN 'CRITICAL' WHEN r >= 70 THEN 'HIGH'
              WHEN r >= 40 THEN 'MEDIUM' WHEN r >= 25 THEN 'LOW' ELSE 'NONE' END) ELSE 'NONE' END AS reorder_priority,
         CASE WHEN r >= 70 THEN 0.0 ELSE round_even(least(greatest(
              0.40 * least(greatest((c - 8.0) / 8.0 * 100.0, 0.0), 100.0) + 0.30 * xr + 0.20 * slow
              + 0.10 * (100.0 - r), 0.0), 100.0) * 100, 0) / 100 END AS m
  FROM risk_e
), risk_table AS (
  SELECT *, CASE WHEN risk_level = 'HIGH' THEN 'NONE'
                 WHEN excess_inventory_units > 0 THEN (CASE WHEN m >= 70 THEN 'HIGH' WHEN m >= 50 THEN 'MEDIUM'
                      WHEN m >= 40 THEN 'LOW' ELSE 'NONE' END) ELSE 'NONE' END AS markdown_clear_priority,
            m AS markdown_clear_score
  FROM risk
)
