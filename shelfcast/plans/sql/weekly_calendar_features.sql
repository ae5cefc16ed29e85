SELECT sku_id, week_start, year(week_start)::INTEGER AS year, month(week_start)::INTEGER AS month,
       weekofyear(week_start)::INTEGER AS week, quarter(week_start)::INTEGER AS quarter,
       sin(2 * pi() * weekofyear(week_start) / 52.0) AS week_sin, cos(2 * pi() * weekofyear(week_start) / 52.0) AS week_cos
FROM panel
