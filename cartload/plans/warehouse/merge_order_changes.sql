SELECT order_number, order_date, required_date, shipped_date, status, comments, customer_number,
       change_id AS last_change_id
FROM (SELECT * FROM order_changes UNION ALL BY NAME SELECT * FROM order_headers)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND op IS DISTINCT FROM 'D'
