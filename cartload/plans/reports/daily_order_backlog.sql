-- uses: valued_orders, order_days
SELECT calendar_date,
       count(order_number) AS n_open,
       coalesce(sum(order_value), 0) AS open_value,
       count(*) FILTER (required_date < calendar_date) AS n_overdue
FROM (SELECT unnest(days) AS calendar_date FROM order_days)
LEFT JOIN (SELECT * FROM valued_orders WHERE status_key <> 'cancelled')
    ON order_date <= calendar_date AND coalesce(shipped_date, DATE 'infinity') > calendar_date
GROUP BY ALL
