-- uses: basket_entries
WITH RECURSIVE seen AS (
    SELECT order_number, [product_key] AS members, n_orders AS n_commonest FROM basket_entries
    UNION ALL
    SELECT * FROM (
        SELECT order_number, list_append(members, product_key) AS grown, greatest(n_commonest, n_orders) AS n_most
        FROM seen JOIN basket_entries USING (order_number)
        WHERE product_key > members[-1]
    )
    QUALIFY 20 * count(*) OVER (PARTITION BY grown) >= greatest(20 * 10, n_most)
)
SELECT array_to_string(members, '|') AS bundle, len(members)::INT AS n_products, count(*) AS n_baskets
FROM seen
WHERE len(members) >= 3
GROUP BY members
