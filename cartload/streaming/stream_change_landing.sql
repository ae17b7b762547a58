SELECT DISTINCT change_id, order_number, op, status, changed_at, changed_at::DATE AS change_date,
       received_at > changed_at + INTERVAL 24 HOURS AS is_late
FROM order_changes
