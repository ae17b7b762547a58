WITH gaps AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY customer_number ORDER BY changed_at) + INTERVAL 30 MINUTES
        AS after_gap
    FROM order_changes WHERE op = 'I'
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_number ORDER BY changed_at) AS session_no
    FROM gaps
)
SELECT customer_number, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(DISTINCT order_number) AS n_orders
FROM numbered
GROUP BY customer_number, session_no
