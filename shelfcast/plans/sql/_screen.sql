-- Screened positions (shared step).
screen AS (
  SELECT position_id, sku_id, category, f AS forecast_units,
         greatest(f - (oh + oo), 0) / greatest(f, 1) * 100 AS stockout_pct,
         greatest(oh - f, 0) / greatest(f, 1) * 100 AS overstock_pct,
         least(greatest(coalesce(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END,
               greatest(greatest(f - (oh + oo), 0) / greatest(f, 1) * 100, greatest(oh - f, 0) / greatest(f, 1) * 100)), 0), 100) AS rs
  FROM (SELECT *, greatest(coalesce(forecast_units, 0), 0) AS f, coalesce(on_hand_units, 0) AS oh,
               coalesce(on_order_units, 0) AS oo FROM whatif_positions) z
)
