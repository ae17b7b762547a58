-- uses: sold_lines, dim_customers
SELECT (3 - grouping(territory_key) - grouping(office_key) - grouping(rep_number))::INT AS depth,
       territory_key, office_key, rep_number,
       count(DISTINCT customer_number) AS n_customers, count(DISTINCT order_number) AS n_orders, sum(revenue) AS revenue
FROM sold_lines
LEFT JOIN dim_customers USING (customer_number)
GROUP BY ROLLUP (territory_key, office_key, rep_number)
HAVING count(*) > 0
