, floored AS (
  SELECT sku_id, date, greatest(on_hand_units, 0) AS units,
         greatest(coalesce(CASE WHEN isnan(on_order_units) THEN NULL ELSE on_order_units END, 0), 0) AS ordered
  FROM counts),
pairs AS (
  SELECT *, lag(date) OVER w AS previous_date, lag(units) OVER w AS previous_units, lag(ordered) OVER w AS due
  FROM floored WINDOW w AS (PARTITION BY sku_id ORDER BY date)),
between_counts AS (
  SELECT p.*, coalesce((SELECT sum(units_sold) FROM clean_sales s
                        WHERE s.sku_id = p.sku_id AND s.date > p.previous_date AND s.date <= p.date), 0) AS sold_units
  FROM pairs p WHERE previous_date IS NOT NULL),
judged AS (SELECT *, round_even(units - (previous_units - sold_units), 2) AS difference FROM between_counts)
SELECT j.sku_id, date, previous_date, previous_units, sold_units, units AS counted_units, difference,
       CASE WHEN difference < 0 THEN 'MISSING' WHEN difference > due THEN 'UNORDERED' ELSE 'EXPLAINED' END AS status,
       CASE WHEN difference < 0 THEN -difference * coalesce(cost, 0) ELSE 0 END AS missing_value
FROM judged j LEFT JOIN costs c ON c.sku_id = j.sku_id
