-- uses: merge_order_changes
SELECT lower(rtrim(status, ' ')) AS status_key, lower(rtrim(country, ' ')) AS country_key,
       count(*) AS n_orders, count(*) - count(shipped_date) AS n_unshipped
FROM merge_order_changes
LEFT JOIN customers USING (customer_number)
GROUP BY ALL
