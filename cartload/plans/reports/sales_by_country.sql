-- uses: sold_lines
SELECT country_key,
       (SELECT min(rtrim(c.country, ' ')) FROM customers c WHERE lower(rtrim(c.country, ' ')) = country_key) AS country,
       count(DISTINCT customer_number) AS n_customers,
       count(DISTINCT order_number) AS n_orders,
       sum(revenue) AS revenue,
       sum(revenue) / nullif((SELECT sum(revenue) FROM sold_lines), 0) AS revenue_share
FROM sold_lines
GROUP BY country_key
