-- uses: valued_orders, order_days
SELECT g.country_key, g.calendar_date, count(order_number) AS n_orders, count(DISTINCT customer_number) AS n_customers
FROM (
    SELECT country_key, unnest((SELECT days FROM order_days)) AS calendar_date FROM valued_orders GROUP BY country_key
) g
LEFT JOIN (SELECT *, order_date + unnest(range(90))::INT AS counted_on FROM valued_orders) o
    ON o.country_key IS NOT DISTINCT FROM g.country_key AND o.counted_on = g.calendar_date
GROUP BY ALL
