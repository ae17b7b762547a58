-- uses: sold_lines
SELECT customer_number, customer_name,
       count(DISTINCT order_number) AS n_orders, max(order_date) AS last_order_date, sum(revenue) AS revenue
FROM sold_lines
LEFT JOIN customers USING (customer_number)
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY ALL
