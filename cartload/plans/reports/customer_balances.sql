-- uses: valued_orders
WITH accounts AS (
    SELECT customer_number, customer_name IS NOT NULL AS is_known, credit_limit,
           (SELECT coalesce(sum(order_value), 0) FROM valued_orders o
            WHERE o.customer_number = n.customer_number AND status_key <> 'cancelled') AS billed,
           (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.customer_number = n.customer_number) AS paid
    FROM (
        SELECT customer_number FROM customers
        UNION SELECT customer_number FROM order_headers
        UNION SELECT customer_number FROM payments
    ) n
    LEFT JOIN customers USING (customer_number)
)
SELECT customer_number, is_known, billed, paid, billed - paid AS balance, credit_limit,
       coalesce(balance > credit_limit, false) AS over_limit
FROM accounts
