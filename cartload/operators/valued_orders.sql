-- Every order with its country and the value of its lines, which is 0 if it has none.
SELECT h.*,
       lower(rtrim(h.status, ' ')) AS status_key,
       lower(rtrim(c.country, ' ')) AS country_key,
       (SELECT coalesce(sum(quantity_ordered * price_each::DECIMAL(21,2)), 0)
        FROM orderdetails d WHERE d.order_number = h.order_number) AS order_value
FROM order_headers h
LEFT JOIN customers c USING (customer_number)
