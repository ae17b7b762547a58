-- uses: table_row_counts
SELECT table_name, NULL::INT AS business_year, n_rows FROM table_row_counts
WHERE table_name NOT IN ('order_headers', 'payments')
UNION ALL SELECT 'order_headers', year(order_date)::INT AS y, count(*) FROM order_headers GROUP BY y
UNION ALL SELECT 'payments', year(payment_date)::INT AS y, count(*) FROM payments GROUP BY y
