-- uses: sold_lines
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY customer_number) AS size
    FROM (SELECT DISTINCT customer_number, product_key FROM sold_lines)
    QUALIFY size >= 5
)
SELECT a.customer_number AS customer_a, b.customer_number AS customer_b,
       count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM bought a
JOIN bought b ON a.product_key = b.product_key AND a.customer_number < b.customer_number
GROUP BY a.customer_number, b.customer_number, a.size, b.size
HAVING 5 * count(*) >= a.size + b.size - count(*)
