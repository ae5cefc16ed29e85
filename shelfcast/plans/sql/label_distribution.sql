, labels AS (
  SELECT * FROM (VALUES ('decision_quadrant', 'Reorder Now', 1), ('decision_quadrant', 'Markdown / Clear', 2),
                        ('decision_quadrant', 'Watch / Volatile', 3), ('decision_quadrant', 'Healthy', 4),
                        ('primary_risk', 'STOCKOUT', 1), ('primary_risk', 'OVERSTOCK', 2), ('primary_risk', 'BALANCED', 3),
                        ('risk_level', 'HIGH', 1), ('risk_level', 'MEDIUM', 2), ('risk_level', 'LOW', 3)) t(label_column, label, position)
), c AS (
  SELECT 'decision_quadrant' AS label_column, decision_quadrant AS label, count(*) AS n FROM grid GROUP BY 2
  UNION ALL SELECT 'primary_risk', primary_risk, count(*) FROM grid GROUP BY 2
  UNION ALL SELECT 'risk_level', risk_level, count(*) FROM grid GROUP BY 2
), t AS (SELECT count(*) AS total FROM grid)
SELECT l.label_column, l.label, l.position::INTEGER AS position, coalesce(c.n, 0) AS count,
       CASE WHEN t.total > 0 THEN round_even(coalesce(c.n, 0) * 100.0 / t.total * 100, 0) / 100 ELSE 0.0 END AS pct
FROM labels l LEFT JOIN c ON c.label_column = l.label_column AND c.label = l.label, t
