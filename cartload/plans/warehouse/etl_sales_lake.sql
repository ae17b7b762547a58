-- uses: sold_lines
SELECT order_number, product_key, order_line_number, customer_number, order_date, shipped_date, order_year,
       quarter(order_date)::INT AS order_quarter, month(order_date)::INT AS order_month,
       status_key, line_key, country_key, quantity_ordered, price_each, revenue
FROM sold_lines
