-- Each SKU-week joined to every stock count within its lead time.
, outcomes AS (
  SELECT r.sku_id, r.week_start, r.risk_level, r.stockout_flag, count(c.date) AS n,
         coalesce(bool_or(c.on_hand_units <= 0), false) AS empty
  FROM risk_table r LEFT JOIN counts c ON c.sku_id = r.sku_id AND c.date >= r.week_start + 7
       AND c.date < r.week_start + 7 + ceil(r.lead_time_days)::INTEGER
  GROUP BY ALL)
SELECT risk_level, stockout_flag, count(*) AS sku_weeks, count(*) FILTER (n > 0) AS scored_weeks,
       count(*) FILTER (empty) AS stockout_weeks,
       100.0 * count(*) FILTER (empty) / nullif(count(*) FILTER (n > 0), 0) AS stockout_percent
FROM outcomes GROUP BY risk_level, stockout_flag
