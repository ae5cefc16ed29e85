, c AS (
  SELECT count(*) AS n,
         stddev_samp(units_sold) AS s1, stddev_samp(unit_price) AS s2, stddev_samp(revenue) AS s3, stddev_samp(promotion) AS s4,
         covar_samp(units_sold, unit_price) AS c12, covar_samp(units_sold, revenue) AS c13, covar_samp(units_sold, promotion) AS c14,
         covar_samp(unit_price, revenue) AS c23, covar_samp(unit_price, promotion) AS c24, covar_samp(revenue, promotion) AS c34
  FROM clean_sales
), p AS (
  SELECT * FROM (VALUES ('units_sold', 1), ('unit_price', 2), ('revenue', 3), ('promotion', 4)) t(name, k)
)
SELECT a.name AS column_a, b.name AS column_b,
       CASE WHEN n < 2 OR sa <= 0 OR sb <= 0 OR sa IS NULL OR sb IS NULL THEN NULL
            WHEN a.k = b.k THEN 1.0 ELSE cov / (sa * sb) END AS correlation
FROM (SELECT a.name, a.k, b.name AS bname, b.k AS bk FROM p a, p b) ab
JOIN p a ON a.k = ab.k JOIN p b ON b.k = ab.bk, c,
LATERAL (SELECT CASE a.k WHEN 1 THEN c.s1 WHEN 2 THEN c.s2 WHEN 3 THEN c.s3 ELSE c.s4 END AS sa,
                CASE b.k WHEN 1 THEN c.s1 WHEN 2 THEN c.s2 WHEN 3 THEN c.s3 ELSE c.s4 END AS sb,
                CASE least(a.k, b.k) * 10 + greatest(a.k, b.k)
                     WHEN 12 THEN c.c12 WHEN 13 THEN c.c13 WHEN 14 THEN c.c14
                     WHEN 23 THEN c.c23 WHEN 24 THEN c.c24 WHEN 34 THEN c.c34 END AS cov)
