-- uses: current_orders, current_lines
WITH lines AS (
    FROM (SELECT order_number, lower(rtrim(product_code, ' ')) AS product_key,
                 date_trunc('month', order_date)::DATE AS old_month,
                 quantity_ordered::DECIMAL(20,0) * price_each AS old_revenue
          FROM orderdetails JOIN order_headers USING (order_number))
    FULL JOIN (SELECT order_number, lower(rtrim(product_code, ' ')) AS product_key,
                      date_trunc('month', order_date)::DATE AS new_month,
                      quantity_ordered::DECIMAL(20,0) * price_each AS new_revenue
               FROM current_lines JOIN current_orders USING (order_number)) USING (order_number, product_key)
), entries(order_month, kind, amount) AS (
    SELECT old_month, 'opening', old_revenue FROM lines
    UNION ALL SELECT new_month, 'closing', new_revenue FROM lines
    UNION ALL SELECT new_month, 'added', new_revenue FROM lines WHERE old_month IS NULL
    UNION ALL SELECT old_month, 'removed', old_revenue FROM lines WHERE new_month IS NULL
    UNION ALL SELECT new_month, 'moved_in', new_revenue FROM lines WHERE old_month <> new_month
    UNION ALL SELECT old_month, 'moved_out', old_revenue FROM lines WHERE old_month <> new_month
    UNION ALL SELECT new_month, 'edited', new_revenue - old_revenue FROM lines WHERE old_month = new_month
)
SELECT order_month,
       sum(if(kind = 'opening', amount, 0))::DECIMAL(38,2) AS opening,
       sum(if(kind = 'added', amount, 0))::DECIMAL(38,2) AS added,
       sum(if(kind = 'removed', amount, 0))::DECIMAL(38,2) AS removed,
       sum(if(kind = 'moved_in', amount, 0))::DECIMAL(38,2) AS moved_in,
       sum(if(kind = 'moved_out', amount, 0))::DECIMAL(38,2) AS moved_out,
       sum(if(kind = 'edited', amount, 0))::DECIMAL(38,2) AS edited,
       sum(if(kind = 'closing', amount, 0))::DECIMAL(38,2) AS closing
FROM entries
WHERE order_month IS NOT NULL
GROUP BY order_month
