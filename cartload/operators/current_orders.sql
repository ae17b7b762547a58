SELECT * FROM (FROM order_headers UNION ALL BY NAME FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND op IS DISTINCT FROM 'D'
