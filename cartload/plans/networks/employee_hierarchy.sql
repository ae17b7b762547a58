-- uses: reporting_walks
SELECT employee_number,
       CASE WHEN w.reached IS NULL THEN 'loop'
            WHEN w.reports_to IS NULL THEN 'rooted'
            ELSE 'broken' END AS chain_status,
       w.reached AS top_employee,
       (len(w.path) - 1)::INT AS depth,
       array_to_string(w.path, '/') AS chain_path
FROM employees
LEFT JOIN (
    SELECT * FROM reporting_walks r ANTI JOIN employees m ON m.employee_number = r.reports_to
) w USING (employee_number)
