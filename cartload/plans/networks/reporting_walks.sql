-- Every employee with themselves and each manager above them, and the path down from there.
WITH RECURSIVE walk AS (
    SELECT employee_number, employee_number AS reached, reports_to, [employee_number] AS path FROM employees
    UNION ALL
    SELECT w.employee_number, m.employee_number, m.reports_to, list_prepend(m.employee_number, w.path)
    FROM walk w JOIN employees m ON m.employee_number = w.reports_to
    WHERE NOT list_contains(w.path, m.employee_number)
)
SELECT * FROM walk
