SELECT position_id, f * price AS expected_revenue, greatest(f - inv, 0) * price AS revenue_at_risk,
       greatest(inv - f, 0) * cost AS capital_locked,
       CASE WHEN f > 0 THEN round_even(inv / f * 100 * 100, 0) / 100 ELSE 0.0 END AS inventory_ratio
FROM (SELECT position_id, coalesce(forecast_units, 0) AS f, coalesce(on_hand_units, 0) AS inv,
             coalesce(selling_price, 0) AS price, coalesce(unit_cost, 0) AS cost FROM whatif_positions) z
