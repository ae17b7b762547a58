-- uses: sold_lines
SELECT product_code, quantity_in_stock,
       coalesce(sum(quantity_ordered) FILTER (status_key IN ('in process', 'on hold')), 0)::BIGINT AS open_units,
       coalesce(sum(quantity_ordered) FILTER (order_date BETWEEN '2024-10-03' AND '2024-12-31'), 0)::BIGINT
           AS recent_units,
       max(order_date) AS last_ordered,
       if(recent_units > 0, 90 * (quantity_in_stock - open_units) / recent_units, NULL) AS days_of_cover
FROM products
LEFT JOIN (SELECT * FROM sold_lines WHERE status_key <> 'cancelled') USING (product_code)
GROUP BY product_code, quantity_in_stock
