, sc AS (
  SELECT l.model_name, p.weekly_units_sold AS a, l.predicted_demand AS pr
  FROM log l JOIN panel p ON p.sku_id = l.sku_id AND p.week_start = l.wk
), w AS (
  SELECT model_name, round_even((CASE WHEN sum(abs(a)) = 0 THEN 0.0 ELSE sum(abs(a - pr)) * 100.0 / sum(abs(a)) END) * 100, 0) / 100 AS wape
  FROM sc GROUP BY model_name
), b AS (SELECT max(wape) FILTER (WHERE model_name = 'seasonal_naive') AS bw FROM w)
SELECT model_name, bw AS baseline_wape, wape AS model_wape,
       CASE WHEN bw IS NULL THEN NULL WHEN bw = 0 THEN 0.0 ELSE round_even((bw - wape) / bw * 100 * 100, 0) / 100 END AS wape_gain_percent,
       CASE WHEN bw IS NULL OR wape IS NULL THEN NULL WHEN wape < bw THEN 'better' WHEN wape > bw THEN 'worse' ELSE 'equal' END AS verdict
FROM w, b WHERE model_name <> 'seasonal_naive'
