-- uses: sold_lines
SELECT grouping(line_key, country_key, order_year)::INT AS subtotal_level, line_key, country_key, order_year,
       count(*) AS n_lines, sum(revenue) AS revenue
FROM sold_lines
GROUP BY CUBE (line_key, country_key, order_year)
HAVING count(*) > 0
