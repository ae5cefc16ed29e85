-- Seasonal naive over expanding folds; the year-earlier week must lie in the fold's training weeks.
, wk AS (SELECT week_start, row_number() OVER (ORDER BY week_start) AS i, count(*) OVER () AS n
         FROM (SELECT DISTINCT week_start FROM panel) d),
v AS (SELECT greatest(1, (max(n) // 6)) AS v FROM wk),
folds AS (
  SELECT f.fold,
         (SELECT week_start FROM wk WHERE i = 1) AS train_start,
         (SELECT week_start FROM wk WHERE i = f.fold * v.v) AS train_end,
         (SELECT week_start FROM wk WHERE i = f.fold * v.v + 1) AS val_start,
         (SELECT week_start FROM wk WHERE i = f.fold * v.v + v.v) AS val_end
  FROM range(1, 6) f(fold), v
), sc AS (
  SELECT fo.*, p.weekly_units_sold AS a, greatest(q.weekly_units_sold, 0) AS pr
  FROM folds fo JOIN panel p ON p.week_start BETWEEN fo.val_start AND fo.val_end
  JOIN panel q ON q.sku_id = p.sku_id AND q.week_start = p.week_start - INTERVAL 364 DAY
              AND q.week_start BETWEEN fo.train_start AND fo.train_end
)
SELECT 'seasonal_naive' AS model, fold::INTEGER AS fold, train_start, train_end, val_start, val_end,
       CASE WHEN sum(abs(a)) <> 0 THEN sum(abs(a - pr)) * 100.0 / sum(abs(a)) END AS wape,
       NULL::BIGINT AS train_rows, count(*) AS validation_rows
FROM sc GROUP BY fold, train_start, train_end, val_start, val_end
UNION ALL
SELECT 'seasonal_naive', NULL, NULL, NULL, NULL, NULL,
       CASE WHEN sum(abs(a)) <> 0 THEN sum(abs(a - pr)) * 100.0 / sum(abs(a)) END, NULL, count(*)
FROM sc HAVING count(*) > 0
