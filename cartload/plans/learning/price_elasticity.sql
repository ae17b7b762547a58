-- uses: sold_lines
SELECT line_key, count(*) AS n_lines,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM (
    SELECT line_key, ln((100 * price_each)::BIGINT / (100 * msrp)::BIGINT) AS x, ln(quantity_ordered) AS y
    FROM sold_lines WHERE quantity_ordered > 0 AND price_each > 0 AND msrp > 0
)
GROUP BY line_key
