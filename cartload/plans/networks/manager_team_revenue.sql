-- uses: reporting_walks, sold_lines
WITH own AS (
    SELECT employee_number, count(DISTINCT customer_number) AS n_customers, coalesce(sum(revenue), 0) AS revenue
    FROM employees
    LEFT JOIN customers ON sales_rep_employee_number = employee_number
    LEFT JOIN sold_lines USING (customer_number)
    GROUP BY ALL
)
SELECT reached AS employee_number,
       sum(revenue) FILTER (len(path) = 1) AS own_revenue,
       count(*) AS team_size,
       sum(n_customers)::BIGINT AS team_customers,
       sum(revenue) AS team_revenue
FROM reporting_walks
JOIN own USING (employee_number)
GROUP BY reached
