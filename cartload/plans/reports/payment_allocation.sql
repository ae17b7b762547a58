-- uses: valued_orders
WITH owed AS (
    SELECT *, sum(order_value) OVER (PARTITION BY customer_number ORDER BY order_date, order_number) AS through
    FROM valued_orders WHERE status_key <> 'cancelled' AND order_value > 0
), paid AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_number ORDER BY payment_date, check_number) AS through
    FROM payments WHERE amount > 0
), passed AS (
    SELECT customer_number, check_number, order_number,
           least(owed.through, paid.through) - greatest(owed.through - order_value, paid.through - amount) AS allocated,
           (payment_date - order_date)::INT AS days_to_pay
    FROM owed JOIN paid USING (customer_number)
)
SELECT * REPLACE (allocated::DECIMAL(10,2) AS allocated) FROM passed WHERE passed.allocated > 0
