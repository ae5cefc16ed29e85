, a AS (SELECT DISTINCT sku_id AS v FROM clean_sales), b AS (SELECT DISTINCT sku_id AS v FROM clean_master WHERE sku_id IS NOT NULL),
j AS (SELECT coalesce(a.v, b.v) AS v, CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN 'both'
                                           WHEN a.v IS NOT NULL THEN 'sales_only' ELSE 'master_only' END AS side
      FROM a FULL JOIN b ON a.v = b.v),
sides AS (SELECT * FROM (VALUES ('both'), ('sales_only'), ('master_only')) t(side))
SELECT s.side, (SELECT count(*) FROM j WHERE j.side = s.side) AS skus,
       coalesce((SELECT list(v ORDER BY v COLLATE "C") FROM (SELECT v FROM j WHERE j.side = s.side ORDER BY v COLLATE "C" LIMIT 20)), []::VARCHAR[]) AS samples
FROM sides s
