SELECT decision_quadrant, rank, sku_id, sales_at_risk, capital_locked FROM (
  SELECT *, row_number() OVER (PARTITION BY decision_quadrant ORDER BY
           CASE WHEN decision_quadrant IN ('Reorder Now', 'Watch / Volatile') THEN sales_at_risk
                WHEN decision_quadrant = 'Markdown / Clear' THEN capital_locked END DESC NULLS LAST,
           sku_id)::INTEGER AS rank
  FROM grid) z
WHERE rank <= 10
