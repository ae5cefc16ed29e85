, sc AS (
  SELECT l.model_name, count(*) AS scored_rows,
         CASE WHEN sum(abs(p.weekly_units_sold)) <> 0
              THEN sum(abs(p.weekly_units_sold - l.predicted_demand)) * 100.0 / sum(abs(p.weekly_units_sold)) END AS cv_wape
  FROM log l JOIN panel p ON p.sku_id = l.sku_id AND p.week_start = l.wk GROUP BY l.model_name
), b AS (SELECT max(cv_wape) FILTER (WHERE model_name = 'seasonal_naive') AS baseline_wape FROM sc),
x AS (
  SELECT sc.*, b.baseline_wape, b.baseline_wape - cv_wape AS improvement,
         CASE WHEN b.baseline_wape <> 0 THEN (b.baseline_wape - cv_wape) / b.baseline_wape * 100.0 END AS improvement_percent,
         cv_wape < b.baseline_wape AS beats_baseline
  FROM sc, b
), best AS (
  SELECT model_name FROM x WHERE model_name <> 'seasonal_naive' AND cv_wape IS NOT NULL
  ORDER BY cv_wape, CASE model_name WHEN 'gbt_shallow' THEN 1 WHEN 'gbt_deep' THEN 2 ELSE 3 END, model_name LIMIT 1
), champ AS (
  SELECT CASE WHEN (SELECT cv_wape FROM x WHERE model_name = (SELECT model_name FROM best)) < (SELECT baseline_wape FROM b)
              THEN (SELECT model_name FROM best) ELSE 'seasonal_naive' END AS m
)
SELECT model_name, scored_rows, cv_wape, baseline_wape, improvement, improvement_percent, beats_baseline,
       model_name = (SELECT m FROM champ) AS is_champion,
       row_number() OVER (ORDER BY cv_wape NULLS LAST, model_name)::INTEGER AS rank
FROM x
