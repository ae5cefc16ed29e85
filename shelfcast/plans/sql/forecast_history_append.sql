SELECT DISTINCT run_id, issued_at, model_name, sku_id, forecast_week, week_start, predicted_demand,
       lower_bound_80, upper_bound_80, on_hand_units, on_order_units
FROM forecast_log
