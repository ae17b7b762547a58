-- uses: sold_lines
SELECT line_key,
       (SELECT min(rtrim(p.product_line, ' ')) FROM products p WHERE lower(rtrim(p.product_line, ' ')) = line_key)
           AS product_line,
       count(DISTINCT order_number) AS n_orders,
       sum(quantity_ordered)::BIGINT AS units,
       sum(revenue) AS revenue,
       rank() OVER (ORDER BY sum(revenue) DESC)::INT AS revenue_rank
FROM sold_lines
GROUP BY line_key
