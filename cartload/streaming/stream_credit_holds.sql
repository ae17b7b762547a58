-- uses: current_orders, current_lines
WITH entries AS (
    SELECT customer_number, quantity_ordered::DECIMAL(20,0) * price_each AS amount
    FROM current_orders JOIN current_lines USING (order_number)
    WHERE lower(rtrim(status, ' ')) <> 'cancelled'
    UNION ALL
    SELECT customer_number, -amount FROM (FROM payments UNION ALL BY NAME FROM payment_changes)
    QUALIFY row_number() OVER (PARTITION BY customer_number, lower(rtrim(check_number, ' '))
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'D'
)
SELECT order_number, customer_number, lower(rtrim(status, ' ')) AS status_key,
       coalesce(owed, 0)::DECIMAL(38,2) AS balance, credit_limit,
       CASE WHEN status_key = 'on hold' AND balance <= credit_limit THEN 'release'
            WHEN status_key = 'in process' AND balance > credit_limit THEN 'hold'
            ELSE 'keep' END AS action
FROM current_orders
LEFT JOIN (SELECT customer_number, sum(amount) AS owed FROM entries GROUP BY 1) USING (customer_number)
LEFT JOIN customers USING (customer_number)
WHERE status_key IN ('on hold', 'in process')
