WITH states AS (
    SELECT order_number, changed_at, change_id, if(op = 'D', NULL, lower(rtrim(status, ' '))) AS status_key
    FROM (SELECT DISTINCT * FROM order_changes UNION ALL BY NAME SELECT * FROM order_headers)
), starts_and_deletes AS (
    SELECT * FROM states
    QUALIFY status_key IS NULL OR status_key IS DISTINCT FROM
        lag(status_key) OVER (PARTITION BY order_number ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT order_number, (count(status_key) OVER history)::INT AS period_no, status_key,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM starts_and_deletes
WINDOW history AS (PARTITION BY order_number ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY status_key IS NOT NULL
