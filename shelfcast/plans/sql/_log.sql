-- Logged forecasts, identical rows once, with the week as a date.
log AS (SELECT *, CAST(week_start AS DATE) AS wk FROM (SELECT DISTINCT * FROM forecast_log) l)
