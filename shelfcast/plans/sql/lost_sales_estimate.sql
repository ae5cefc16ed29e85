-- Each spell joined to the 28 days before it, one by one.
, spells AS (
  SELECT sku_id, min(date) AS start_date, coalesce(min(seen) - 1, max(date)) AS end_date FROM (
    SELECT sku_id, date, (SELECT min(n.date) FROM counts n
                          WHERE n.sku_id = c.sku_id AND n.date > c.date AND n.on_hand_units > 0) AS seen
    FROM counts c WHERE on_hand_units <= 0) e
  GROUP BY sku_id, seen),
sold AS (SELECT sku_id, date, sum(units_sold) AS units FROM clean_sales GROUP BY ALL),
starts AS (SELECT sku_id, min(date) AS first_sale FROM clean_sales GROUP BY sku_id),
normal AS (
  SELECT d.sku_id, d.start_date, avg(coalesce(s.units, 0)) AS units
  FROM (SELECT sku_id, start_date, start_date - CAST(unnest(range(1, 29)) AS INTEGER) AS day FROM spells) d
  JOIN starts f ON f.sku_id = d.sku_id AND d.day >= f.first_sale
  LEFT JOIN sold s ON s.sku_id = d.sku_id AND s.date = d.day
  WHERE NOT EXISTS (SELECT 1 FROM spells o WHERE o.sku_id = d.sku_id AND d.day BETWEEN o.start_date AND o.end_date)
  GROUP BY d.sku_id, d.start_date),
per AS (
  SELECT p.sku_id, p.start_date, p.end_date, p.end_date - p.start_date + 1 AS days,
         coalesce((SELECT sum(units) FROM sold s WHERE s.sku_id = p.sku_id AND s.date BETWEEN p.start_date AND p.end_date), 0) AS sold_units,
         n.units AS normal_daily_units
  FROM spells p LEFT JOIN normal n ON n.sku_id = p.sku_id AND n.start_date = p.start_date),
lost AS (SELECT *, CASE WHEN normal_daily_units IS NOT NULL THEN greatest(normal_daily_units * days - sold_units, 0) END AS lost_units FROM per)
SELECT l.*, lost_units * coalesce(m.list_price, 0) AS lost_revenue
FROM lost l LEFT JOIN clean_master m ON m.sku_id = l.sku_id
