SELECT count(*) AS total_products, trunc(coalesce(sum(f), 0))::BIGINT AS forecast_units,
       trunc(coalesce(sum(inv), 0))::BIGINT AS inventory, coalesce(sum(f * price), 0.0) AS expected_revenue,
       coalesce(sum(greatest(inv - f, 0) * cost), 0.0) AS capital_locked,
       coalesce(sum(greatest(f - inv, 0) * price), 0.0) AS revenue_at_risk,
       count(*) FILTER (WHERE f > inv) AS stockout, count(*) FILTER (WHERE inv > f) AS overstock
FROM (SELECT coalesce(forecast_units, 0) AS f, coalesce(on_hand_units, 0) AS inv,
             coalesce(selling_price, 0) AS price, coalesce(unit_cost, 0) AS cost FROM whatif_positions) z
