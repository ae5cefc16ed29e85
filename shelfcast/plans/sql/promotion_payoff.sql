-- Each promoted row joined to the normal rows around it.
, priced AS (SELECT *, row_number() OVER () AS id FROM clean_sales WHERE unit_price > 0),
scored AS (
  SELECT p.id, p.sku_id, any_value(p.units_sold) AS units, any_value(p.unit_price) AS price,
         avg(n.units_sold) AS n, avg(n.unit_price) AS p
  FROM priced p LEFT JOIN priced n ON n.sku_id = p.sku_id AND n.promotion <> 1 AND n.date BETWEEN p.date - 28 AND p.date + 28
  WHERE p.promotion = 1 GROUP BY p.id, p.sku_id)
SELECT s.sku_id, count(*) AS promoted_rows, count(n) AS scored_rows,
       coalesce(sum(units) FILTER (n IS NOT NULL), 0) AS promoted_units, coalesce(sum(n), 0) AS normal_units,
       100 * (coalesce(sum(units) FILTER (n IS NOT NULL), 0) / nullif(sum(n), 0) - 1) AS uplift_percent,
       sum(units * (price - nullif(cost, 0)) - n * (p - nullif(cost, 0))) AS extra_margin
FROM scored s LEFT JOIN costs c ON c.sku_id = s.sku_id GROUP BY s.sku_id
