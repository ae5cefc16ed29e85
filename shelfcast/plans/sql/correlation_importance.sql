, d AS (SELECT daily.*, cal.is_weekend FROM daily LEFT JOIN cal ON cal.date = daily.date), c AS (
  SELECT 'unit_price' AS feature, count(*) FILTER (WHERE unit_price IS NOT NULL) AS n,
         corr(units_sold, unit_price) AS r, stddev_samp(unit_price) AS sx, stddev_samp(units_sold) FILTER (WHERE unit_price IS NOT NULL) AS sy FROM d
  UNION ALL SELECT 'list_price', count(*) FILTER (WHERE list_price IS NOT NULL), corr(units_sold, list_price),
         stddev_samp(list_price), stddev_samp(units_sold) FILTER (WHERE list_price IS NOT NULL) FROM d
  UNION ALL SELECT 'on_hand_units', count(*) FILTER (WHERE on_hand_units IS NOT NULL), corr(units_sold, on_hand_units),
         stddev_samp(on_hand_units), stddev_samp(units_sold) FILTER (WHERE on_hand_units IS NOT NULL) FROM d
  UNION ALL SELECT 'on_order_units', count(*) FILTER (WHERE on_order_units IS NOT NULL), corr(units_sold, on_order_units),
         stddev_samp(on_order_units), stddev_samp(units_sold) FILTER (WHERE on_order_units IS NOT NULL) FROM d
  UNION ALL SELECT 'is_weekend', count(*) FILTER (WHERE is_weekend IS NOT NULL), corr(units_sold, is_weekend),
         stddev_samp(is_weekend), stddev_samp(units_sold) FILTER (WHERE is_weekend IS NOT NULL) FROM d
), a AS (
  SELECT feature, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN abs(r) END AS abs_correlation FROM c
)
SELECT feature, abs_correlation,
       row_number() OVER (ORDER BY abs_correlation DESC NULLS LAST, feature)::INTEGER AS rank
FROM a
