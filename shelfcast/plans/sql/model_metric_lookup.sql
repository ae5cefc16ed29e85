, sc AS (
  SELECT l.model_name, CASE WHEN sum(abs(p.weekly_units_sold)) <> 0
              THEN sum(abs(p.weekly_units_sold - l.predicted_demand)) * 100.0 / sum(abs(p.weekly_units_sold)) END AS cv_wape
  FROM log l JOIN panel p ON p.sku_id = l.sku_id AND p.week_start = l.wk GROUP BY l.model_name
)
SELECT model_name, cv_wape AS wape FROM sc WHERE contains(lower(model_name), 'gbt')
ORDER BY cv_wape NULLS LAST, model_name LIMIT 1
