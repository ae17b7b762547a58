-- uses: valued_orders
SELECT order_number, customer_number, order_date, exposure, exposure - credit_limit AS excess
FROM (
    SELECT *, sum(order_value) OVER (PARTITION BY customer_number ORDER BY order_date, order_number) - (
        SELECT coalesce(sum(amount), 0) FROM payments p
        WHERE p.customer_number = o.customer_number AND p.payment_date <= o.order_date
    ) AS exposure
    FROM valued_orders o WHERE status_key <> 'cancelled'
)
JOIN customers USING (customer_number)
WHERE exposure > credit_limit
