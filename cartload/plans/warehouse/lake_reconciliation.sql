WITH source AS (
    SELECT CASE WHEN h.order_number IS NULL THEN 'no_order'
                WHEN c.customer_number IS NULL AND p.product_code IS NULL THEN 'no_customer_no_product'
                WHEN c.customer_number IS NULL THEN 'no_customer'
                WHEN p.product_code IS NULL THEN 'no_product'
                ELSE 'complete' END AS category,
           d.quantity_ordered * d.price_each::DECIMAL(21,2) AS revenue
    FROM orderdetails d
    LEFT JOIN order_headers h ON h.order_number = d.order_number
    LEFT JOIN customers c ON c.customer_number = h.customer_number
    LEFT JOIN products p ON lower(rtrim(p.product_code, ' ')) = lower(rtrim(d.product_code, ' '))
)
SELECT category,
       count(revenue) AS source_lines,
       coalesce(sum(revenue), 0) AS source_revenue,
       if(category = 'no_order', 0, source_lines) AS fact_lines,
       if(category = 'no_order', 0, source_revenue) AS fact_revenue
FROM (SELECT unnest(['no_order', 'no_customer_no_product', 'no_customer', 'no_product', 'complete']) AS category)
LEFT JOIN source USING (category)
GROUP BY category
