SELECT date, day_name, month, is_weekend, is_holiday, season, promotion_event FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY is_holiday DESC, is_weekend DESC,
                               day_name NULLS LAST, season NULLS LAST, promotion_event NULLS LAST) AS rn
  FROM (
    SELECT coalesce(try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d'),
                    try_strptime(t, '%Y/%m/%d'), try_strptime(t, '%m-%d-%Y'), try_strptime(t, '%m/%d/%Y'))::DATE AS date,
           nullif(trim(day_name), '') AS day_name, coalesce(month, 0) AS month,
           coalesce(is_weekend, 0) AS is_weekend, coalesce(is_holiday, 0) AS is_holiday,
           nullif(trim(season), '') AS season, nullif(trim(promotion_event), '') AS promotion_event
    FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^\s+|\s+$', '', 'g') AS t FROM calendar) r) q
  WHERE date IS NOT NULL) z
WHERE rn = 1
