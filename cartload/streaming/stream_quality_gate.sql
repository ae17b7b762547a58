-- uses: staged_cells AS raw_cells, judged_cells
SELECT row_id, table_name,
       CASE WHEN count(column_name) = 0 THEN 'unknown_table'
            WHEN bool_or(is_missing) THEN 'null_required'
            WHEN count(fault) > 0 THEN 'bad_value'
            ELSE 'valid' END AS verdict,
       coalesce(
           arg_min(column_name, position) FILTER (is_missing),
           arg_min(column_name, position) FILTER (fault IS NOT NULL)
       ) AS first_bad_column
FROM staged_rows
LEFT JOIN judged_cells USING (row_id, table_name)
GROUP BY ALL
