-- Every order and product in it, with the number of orders that have the product.
SELECT *, count(*) OVER (PARTITION BY product_key) AS n_orders
FROM (SELECT DISTINCT order_number, lower(rtrim(product_code, ' ')) AS product_key FROM orderdetails)
