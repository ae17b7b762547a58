-- uses: sold_lines
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT customer_number, max(order_date) AS last_order_date, count(DISTINCT order_number) AS n_orders,
           sum(revenue) AS revenue
    FROM sold_lines SEMI JOIN customers USING (customer_number)
    GROUP BY ALL
)
