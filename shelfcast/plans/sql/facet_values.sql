WITH s AS (
  SELECT sku_id, category,
         CASE WHEN least(greatest(coalesce(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END,
                   greatest(greatest(f - (oh + oo), 0) / greatest(f, 1) * 100, greatest(oh - f, 0) / greatest(f, 1) * 100)), 0), 100) >= 70 THEN 'HIGH'
              WHEN least(greatest(coalesce(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END,
                   greatest(greatest(f - (oh + oo), 0) / greatest(f, 1) * 100, greatest(oh - f, 0) / greatest(f, 1) * 100)), 0), 100) >= 40 THEN 'MEDIUM'
              ELSE 'LOW' END AS risk_level
  FROM (SELECT *, greatest(coalesce(forecast_units, 0), 0) AS f, coalesce(on_hand_units, 0) AS oh,
               coalesce(on_order_units, 0) AS oo FROM whatif_positions) z
), v AS (
  SELECT DISTINCT 'category' AS facet, upper(nullif(trim(category), '')) AS value FROM s
  UNION SELECT DISTINCT 'sku_id', nullif(trim(sku_id), '') FROM s
  UNION SELECT DISTINCT 'risk_level', risk_level FROM s
)
SELECT facet, value,
       row_number() OVER (PARTITION BY facet ORDER BY CASE WHEN facet = 'risk_level' THEN
                          (CASE value WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END) END, value COLLATE "C")::INTEGER AS position
FROM v WHERE value IS NOT NULL
