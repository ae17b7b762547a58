-- uses: sold_lines
SELECT product_code, revenue,
       row_number() OVER best_first AS position,
       sum(revenue) OVER best_first AS cumulative_revenue,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_code, coalesce(sum(revenue), 0) AS revenue
    FROM products LEFT JOIN sold_lines USING (product_code) GROUP BY ALL
)
WINDOW best_first AS (ORDER BY revenue DESC, product_code)
