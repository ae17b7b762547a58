-- uses: sold_lines
SELECT country_key, order_year, product_key, sum(quantity_ordered)::BIGINT AS units, sum(revenue) AS revenue,
       rank() OVER (PARTITION BY country_key, order_year ORDER BY sum(revenue) DESC)::INT AS revenue_rank
FROM sold_lines
WHERE status_key <> 'cancelled'
GROUP BY country_key, order_year, product_key
QUALIFY revenue_rank <= 5
