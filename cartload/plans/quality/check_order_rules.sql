SELECT order_number, rule, customer_number
FROM (
    SELECT order_number, 'shipped_before_ordered' AS rule FROM order_headers WHERE shipped_date < order_date
    UNION SELECT order_number, 'required_before_ordered' FROM order_headers WHERE required_date < order_date
    UNION SELECT order_number, 'shipped_without_date' FROM order_headers
          WHERE lower(rtrim(status, ' ')) = 'shipped' AND shipped_date IS NULL
    UNION SELECT order_number, 'no_lines' FROM order_headers ANTI JOIN orderdetails USING (order_number)
    UNION SELECT order_number, 'repeated_line_number' FROM orderdetails
          GROUP BY order_number HAVING count(DISTINCT order_line_number) < count(*)
    UNION SELECT order_number, 'nonpositive_line' FROM orderdetails WHERE quantity_ordered <= 0 OR price_each <= 0
)
JOIN order_headers USING (order_number)
