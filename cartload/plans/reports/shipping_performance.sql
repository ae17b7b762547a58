-- uses: valued_orders
SELECT country_key, year(order_date)::INT AS order_year,
       count(*) AS n_orders,
       count(delay) AS n_shipped,
       count(delay) FILTER (shipped_date > required_date) AS n_late,
       avg(delay) AS mean_days,
       list(delay ORDER BY delay NULLS LAST)[(50 * count(delay) + 99) // 100] AS median_days,
       list(delay ORDER BY delay NULLS LAST)[(90 * count(delay) + 99) // 100] AS p90_days
FROM (SELECT *, if(shipped_date >= order_date, shipped_date - order_date, NULL)::INT AS delay FROM valued_orders)
GROUP BY ALL
