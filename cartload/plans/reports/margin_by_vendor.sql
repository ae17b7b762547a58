-- uses: sold_lines
SELECT vendor_key, line_key,
       sum(revenue) AS revenue,
       sum(quantity_ordered * buy_price::DECIMAL(21,2)) AS cost,
       sum(revenue) - cost AS margin,
       sum(revenue) / nullif(sum(quantity_ordered * msrp::DECIMAL(21,2)), 0) AS price_realization,
       count(*) FILTER (price_each < buy_price) AS n_below_cost
FROM sold_lines
WHERE product_code IS NOT NULL
GROUP BY vendor_key, line_key
