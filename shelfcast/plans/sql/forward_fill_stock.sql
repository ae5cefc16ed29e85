SELECT date, sku_id, loaded_at, units_sold, on_hand_units,
       last_value(on_hand_units IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY date, loaded_at, units_sold, unit_price, revenue, promotion
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS on_hand_filled
FROM daily
