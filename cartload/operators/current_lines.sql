SELECT * FROM (FROM orderdetails UNION ALL BY NAME FROM line_changes)
QUALIFY row_number() OVER (PARTITION BY order_number, lower(rtrim(product_code, ' '))
                           ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND op IS DISTINCT FROM 'D'
