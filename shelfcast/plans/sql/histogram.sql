, v AS (SELECT risk_score AS x FROM risk_table WHERE risk_score IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(floor((x - s.lo) / s.w) + 1, 20) END::INTEGER AS bin, count(*) AS n
      FROM v, s GROUP BY 1)
SELECT g.i::INTEGER AS bin, s.lo + (g.i - 1) * s.w AS lower, s.lo + g.i * s.w AS upper, coalesce(b.n, 0) AS count
FROM s, range(1, 21) g(i) LEFT JOIN b ON b.bin = g.i
