-- uses: valued_orders
WITH owed AS (
    SELECT customer_number, order_date, DATE '2024-12-31' - order_date AS age,
           least(order_value, sum(order_value) OVER (PARTITION BY customer_number ORDER BY order_date, order_number) - (
               SELECT greatest(coalesce(sum(amount), 0), 0) FROM payments p
               WHERE p.customer_number = o.customer_number AND payment_date <= DATE '2024-12-31'
           )) AS unpaid
    FROM valued_orders o
    WHERE status_key <> 'cancelled' AND order_value > 0 AND order_date <= DATE '2024-12-31'
)
SELECT customer_number,
       sum(if(age BETWEEN 0 AND 30, unpaid, 0)) AS due_0_30,
       sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS due_31_60,
       sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS due_61_90,
       sum(if(age > 90, unpaid, 0)) AS due_over_90,
       count(*) AS n_open_orders,
       min(order_date) AS oldest_open_date
FROM owed
WHERE unpaid > 0
GROUP BY ALL
