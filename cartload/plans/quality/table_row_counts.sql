SELECT 'customers' AS table_name, count(*) AS n_rows FROM customers
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'offices', count(*) FROM offices
UNION ALL SELECT 'orderdetails', count(*) FROM orderdetails
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'productlines', count(*) FROM productlines
UNION ALL SELECT 'products', count(*) FROM products
