SELECT count(*) AS total_skus, round_even(coalesce(sum(sales_at_risk), 0) * 100, 0) / 100 AS total_sales_at_risk,
       round_even(coalesce(sum(capital_locked), 0) * 100, 0) / 100 AS total_capital_locked,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_skus,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk_skus,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk_skus,
       count(*) FILTER (WHERE primary_risk = 'STOCKOUT') AS stockout_skus,
       count(*) FILTER (WHERE primary_risk = 'OVERSTOCK') AS overstock_skus,
       count(*) FILTER (WHERE primary_risk = 'BALANCED') AS balanced_skus
FROM supply WHERE sku_id IS NOT NULL AND risk_level IS NOT NULL AND primary_risk IS NOT NULL
