-- Every line that has an order, with what is known of its product and customer.
SELECT d.order_number, d.order_line_number, d.quantity_ordered, d.price_each,
       lower(rtrim(d.product_code, ' ')) AS product_key,
       (d.quantity_ordered * d.price_each::DECIMAL(21,2))::DECIMAL(21,2) AS revenue,
       h.customer_number, h.order_date, h.shipped_date,
       year(h.order_date)::INT AS order_year,
       date_trunc('month', h.order_date)::DATE AS order_month,
       lower(rtrim(h.status, ' ')) AS status_key,
       lower(rtrim(c.country, ' ')) AS country_key,
       lower(rtrim(p.product_line, ' ')) AS line_key,
       lower(rtrim(p.product_vendor, ' ')) AS vendor_key,
       p.product_code, p.buy_price, p.msrp
FROM orderdetails d
JOIN order_headers h USING (order_number)
LEFT JOIN customers c USING (customer_number)
LEFT JOIN products p ON lower(rtrim(p.product_code, ' ')) = lower(rtrim(d.product_code, ' '))
