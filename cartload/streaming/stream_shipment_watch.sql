SELECT p.order_number, placed_at, min(s.changed_at) AS shipped_at,
       CASE WHEN shipped_at IS NOT NULL THEN 'shipped'
            WHEN (SELECT max(changed_at) FROM order_changes) > placed_at + INTERVAL 168 HOURS THEN 'overdue'
            ELSE 'waiting' END AS outcome
FROM (SELECT order_number, min(changed_at) AS placed_at FROM order_changes WHERE op = 'I' GROUP BY ALL) p
LEFT JOIN order_changes s
    ON s.order_number = p.order_number AND s.op = 'U' AND lower(rtrim(s.status, ' ')) = 'shipped'
    AND s.changed_at BETWEEN placed_at AND placed_at + INTERVAL 168 HOURS
GROUP BY p.order_number, placed_at
