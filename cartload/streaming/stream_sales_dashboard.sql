-- uses: sold_lines
SELECT line_key, country_key, order_month, count(*) AS n_lines, sum(quantity_ordered)::BIGINT AS units,
       sum(revenue) AS revenue
FROM sold_lines
GROUP BY ALL
