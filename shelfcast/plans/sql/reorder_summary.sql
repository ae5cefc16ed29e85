-- Headline figures of the reorder list, built from the composite risk rules.
, f AS (
  SELECT p.*, CASE WHEN q.weekly_units_sold IS NULL THEN p.weekly_units_sold ELSE greatest(q.weekly_units_sold, 0) END AS fc
  FROM panel p LEFT JOIN panel q ON q.sku_id = p.sku_id AND q.week_start = p.week_start - INTERVAL 364 DAY
), pos AS (
  SELECT fc, least(greatest(coalesce(lead_time_days, 14.0), 1.0), 365.0) AS lt,
         coalesce(reorder_point, 0.0) AS rp,
         CASE WHEN coalesce(reorder_point, 0.0) > 0 THEN reorder_point ELSE 0.0 END AS s,
         greatest(coalesce(on_hand_units, 0.0) + coalesce(on_order_units, 0.0), 0.0) AS a
  FROM f
), p2 AS (SELECT *, fc * lt / 7.0 AS d FROM pos),
p3 AS (SELECT *, a - d AS p, least(greatest(a / greatest(fc, 0.01), 0.0), 999.0) AS c FROM p2),
sc AS (
  SELECT *, round_even(least(greatest(
      0.30 * (CASE WHEN d > 0 THEN least(greatest((d - a) / d * 100.0, 0.0), 100.0) ELSE 0.0 END)
    + 0.20 * least(greatest((8.0 - c) / 8.0 * 100.0, 0.0), 100.0)
    + 0.15 * (CASE WHEN s > 0 THEN least(greatest((s - p) / s * 100.0, 0.0), 100.0) ELSE 0.0 END)
    + 0.15 * (CASE WHEN a > 0 THEN least(greatest(fc / a * 100.0, 0.0), 100.0) ELSE 100.0 END)
    + 0.10 * least(greatest((lt - 7.0) / 30.0 * 100.0, 0.0), 100.0)
    + 0.10 * (CASE WHEN rp > 0 THEN least(greatest((rp - a) / rp * 100.0, 0.0), 100.0) ELSE 0.0 END)
    + (CASE WHEN d > 0 THEN least(greatest(-p, 0.0) / d * 15.0, 15.0) ELSE 0.0 END), 0.0), 100.0) * 100.0, 0) / 100.0 AS r,
    ceil(greatest(d + s - a, 0.0))::BIGINT AS qty
  FROM p3
), pr AS (
  SELECT qty, CASE WHEN qty > 0 THEN (CASE WHEN r >= 80 THEN 'CRITICAL' WHEN r >= 70 THEN 'HIGH'
                   WHEN r >= 40 THEN 'MEDIUM' WHEN r >= 25 THEN 'LOW' ELSE 'NONE' END) ELSE 'NONE' END AS prio
  FROM sc
), lst AS (SELECT * FROM pr WHERE qty > 0 OR prio <> 'NONE')
SELECT count(*) AS records, coalesce(sum(qty), 0)::BIGINT AS total_reorder_units,
       count(*) FILTER (WHERE prio = 'CRITICAL') AS critical, count(*) FILTER (WHERE prio = 'HIGH') AS high,
       count(*) FILTER (WHERE prio = 'MEDIUM') AS medium, count(*) FILTER (WHERE prio = 'LOW') AS low,
       CASE WHEN count(*) FILTER (WHERE prio = 'CRITICAL') > 0 THEN 'CRITICAL'
            WHEN count(*) FILTER (WHERE prio = 'HIGH') > 0 THEN 'HIGH'
            WHEN count(*) FILTER (WHERE prio = 'MEDIUM') > 0 THEN 'MEDIUM'
            WHEN count(*) FILTER (WHERE prio = 'LOW') > 0 THEN 'LOW' ELSE 'NONE' END AS alert
FROM lst
