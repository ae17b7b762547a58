WITH placed AS (
    SELECT customer_number, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_number))::DATE AS cohort_month
    FROM order_headers
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_number) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_date) FROM placed))))::INT
               AS months_since
    FROM placed GROUP BY cohort_month
)
SELECT g.cohort_month, months_since, cohort_size, count(DISTINCT customer_number) AS n_active,
       n_active / cohort_size AS retention
FROM grid g
LEFT JOIN placed p
    ON p.cohort_month = g.cohort_month AND date_diff('month', p.cohort_month, p.order_date) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
