SELECT date, sum(units_sold) AS units_sold FROM clean_sales GROUP BY date
