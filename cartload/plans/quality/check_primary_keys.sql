-- uses: staged_cells AS raw_cells, judged_cells
SELECT table_name, key_text, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (
    SELECT row_id, table_name, string_agg(lower(rtrim(typed, ' ')), '|' ORDER BY position) AS key_text
    FROM judged_cells WHERE in_key
    GROUP BY ALL HAVING NOT bool_or(is_missing OR fault IS NOT NULL)
)
GROUP BY ALL
HAVING count(*) > 1
