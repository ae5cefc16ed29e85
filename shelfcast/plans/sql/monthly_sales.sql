SELECT strftime(date, '%Y-%m') AS month, sum(units_sold) AS units_sold FROM clean_sales GROUP BY 1
