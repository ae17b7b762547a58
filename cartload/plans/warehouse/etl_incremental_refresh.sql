-- uses: merge_order_changes
SELECT date_trunc('month', order_date)::DATE AS order_month,
       lower(rtrim(status, ' ')) AS status_key,
       count(DISTINCT order_number) AS n_orders,
       count(DISTINCT customer_number) AS n_customers,
       count(*) AS n_lines,
       sum(quantity_ordered * price_each::DECIMAL(21,2)) AS revenue
FROM merge_order_changes
JOIN orderdetails USING (order_number)
GROUP BY ALL
