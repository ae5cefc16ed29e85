, a AS (SELECT DISTINCT week_start AS v FROM panel), b AS (SELECT DISTINCT date AS v FROM clean_snaps),
j AS (SELECT coalesce(a.v, b.v) AS v, CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN 'both'
                                           WHEN a.v IS NOT NULL THEN 'weeks_only' ELSE 'snapshots_only' END AS side
      FROM a FULL JOIN b ON a.v = b.v),
sides AS (SELECT * FROM (VALUES ('both'), ('weeks_only'), ('snapshots_only')) t(side))
SELECT s.side, (SELECT count(*) FROM j WHERE j.side = s.side) AS dates,
       coalesce((SELECT list(v ORDER BY v) FROM (SELECT v FROM j WHERE j.side = s.side ORDER BY v LIMIT 20)), []::DATE[]) AS samples
FROM sides s
