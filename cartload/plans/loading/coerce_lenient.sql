-- uses: staged_cells AS raw_cells, judged_cells
SELECT row_id, table_name,
       string_agg(coalesce(lenient, '<null>'), '|' ORDER BY position) AS row_text,
       coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (fault IS NOT NULL OR is_missing), '') AS coerced
FROM judged_cells
GROUP BY ALL
