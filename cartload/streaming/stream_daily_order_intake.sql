SELECT changed_at::DATE AS change_date, lower(rtrim(country, ' ')) AS country_key,
       count(DISTINCT change_id) FILTER (received_at < changed_at::DATE + INTERVAL 48 HOURS) AS n_on_time,
       count(DISTINCT change_id) FILTER (received_at >= changed_at::DATE + INTERVAL 48 HOURS) AS n_late
FROM order_changes
LEFT JOIN customers USING (customer_number)
WHERE op = 'I'
GROUP BY ALL
