-- uses: basket_entries
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS n_both, a.n_orders AS n_a, b.n_orders AS n_b,
       n_both / n_a AS confidence,
       n_both * (SELECT count(DISTINCT order_number) FROM orderdetails) / (n_a * n_b) AS lift
FROM basket_entries a
JOIN basket_entries b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.n_orders, b.n_orders
HAVING count(*) >= 5
