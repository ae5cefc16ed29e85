-- The composite weekly risk score over the panel with the seasonal-naive fallback forecast.
, f AS (
  SELECT p.*, CASE WHEN q.weekly_units_sold IS NULL THEN p.weekly_units_sold ELSE greatest(q.weekly_units_sold, 0) END AS fc
  FROM panel p LEFT JOIN panel q ON q.sku_id = p.sku_id AND q.week_start = p.week_start - INTERVAL 364 DAY
), pos AS (
  SELECT sku_id, week_start, fc,
         least(greatest(coalesce(lead_time_days, 14.0), 1.0), 365.0) AS lt,
         coalesce(reorder_point, 0.0) AS rp,
         CASE WHEN coalesce(reorder_point, 0.0) > 0 THEN reorder_point ELSE 0.0 END AS s,
         greatest(coalesce(on_hand_units, 0.0) + coalesce(on_order_units, 0.0), 0.0) AS a
  FROM f
), pos2 AS (
  SELECT *, fc * lt / 7.0 AS d FROM pos
), pos3 AS (
  SELECT *, a - d AS p, least(greatest(a / greatest(fc, 0.01), 0.0), 999.0) AS c FROM pos2
), pr AS (
  SELECT *,
    CASE WHEN d > 0 THEN least(greatest((d - a) / d * 100.0, 0.0), 100.0) ELSE 0.0 END AS p1,
    least(greatest((8.0 - c) / 8.0 * 100.0, 0.0), 100.0) AS p2,
    CASE WHEN s > 0 THEN least(greatest((s - p) / s * 100.0, 0.0), 100.0) ELSE 0.0 END AS p3,
    CASE WHEN a > 0 THEN least(greatest(fc / a * 100.0, 0.0), 100.0) ELSE 100.0 END AS p4,
    least(greatest((lt - 7.0) / 30.0 * 100.0, 0.0), 100.0) AS p5,
    CASE WHEN rp > 0 THEN least(greatest((rp - a) / rp * 100.0, 0.0), 100.0) ELSE 0.0 END AS p6,
    CASE WHEN d > 0 THEN least(greatest(-p, 0.0) / d * 15.0, 15.0) ELSE 0.0 END AS bonus
  FROM pos3
)
SELECT sku_id, week_start, p1 AS stockout_risk_score, p3 AS safety_gap_pressure, p4 AS demand_pressure,
       p5 AS lead_time_pressure, p6 AS reorder_point_pressure,
       round_even(least(greatest(0.30 * p1 + 0.20 * p2 + 0.15 * p3 + 0.15 * p4 + 0.10 * p5 + 0.10 * p6 + bonus, 0.0), 100.0) * 100.0, 0) / 100.0 AS risk_score,
       CASE WHEN round_even(least(greatest(0.30 * p1 + 0.20 * p2 + 0.15 * p3 + 0.15 * p4 + 0.10 * p5 + 0.10 * p6 + bonus, 0.0), 100.0) * 100.0, 0) / 100.0 >= 70 THEN 'HIGH'
            WHEN round_even(least(greatest(0.30 * p1 + 0.20 * p2 + 0.15 * p3 + 0.15 * p4 + 0.10 * p5 + 0.10 * p6 + bonus, 0.0), 100.0) * 100.0, 0) / 100.0 >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN p1 >= 70 THEN 'HIGH' WHEN p1 >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS stockout_risk_level,
       CASE WHEN p1 >= 70 THEN 'HIGH' WHEN p1 >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS stockout_risk
FROM pr
