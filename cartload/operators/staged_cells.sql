-- The raw value of every declared column in every staged row.
-- uses: declared_columns
SELECT row_id, d.*,
       list_filter(cells, lambda c: lower(c.column_name) = d.column_name)[1] AS cell,
       struct_extract(cell, 'raw_value') AS raw_value
FROM staged_rows
JOIN declared_columns d USING (table_name)
