, wk AS (SELECT week_start, row_number() OVER (ORDER BY week_start) AS i, count(*) OVER () AS n
         FROM (SELECT DISTINCT week_start FROM panel) d),
v AS (SELECT greatest(1, (max(n) // 6)) AS v FROM wk)
SELECT f.fold::INTEGER AS fold,
       (SELECT week_start FROM wk WHERE i = 1) AS train_start,
       (SELECT week_start FROM wk WHERE i = f.fold * v.v) AS train_end,
       (SELECT week_start FROM wk WHERE i = f.fold * v.v + 1) AS val_start,
       (SELECT week_start FROM wk WHERE i = f.fold * v.v + v.v) AS val_end,
       (f.fold * v.v)::INTEGER AS train_weeks, v.v::INTEGER AS val_weeks
FROM range(1, 6) f(fold), v
