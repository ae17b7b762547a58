-- uses: staged_cells AS raw_cells, judged_cells
SELECT row_id, table_name,
       string_agg(coalesce(typed, '<null>'), '|' ORDER BY position) AS row_text,
       (count(raw_value) - count(typed))::INT AS n_nulled
FROM judged_cells
GROUP BY ALL
