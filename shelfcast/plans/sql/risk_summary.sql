SELECT count(*) AS total_rows, count(*) FILTER (WHERE risk_score >= 70) AS high_rows,
       count(*) FILTER (WHERE risk_score >= 40 AND risk_score < 70) AS medium_rows,
       count(*) FILTER (WHERE risk_score < 40) AS low_rows, avg(risk_score) AS mean_score,
       min(risk_score) AS min_score, max(risk_score) AS max_score
FROM risk_table
