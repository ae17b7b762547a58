SELECT order_number, change_id AS last_change_id, changed_at, op = 'D' AS is_deleted,
       status, shipped_date, customer_number,
       count(DISTINCT change_id) OVER (PARTITION BY order_number) AS n_changes
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, change_id DESC) = 1
