-- uses: stream_quality_gate, stored_values
WITH keyed AS (
    SELECT row_id, table_name, string_agg(lower(rtrim(typed, ' ')), '|' ORDER BY position) AS key_text
    FROM judged_cells WHERE in_key GROUP BY ALL
), new_keys AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY table_name, key_text) AS winner
    FROM keyed
    JOIN stream_quality_gate USING (row_id, table_name)
    ANTI JOIN stored_values USING (table_name, key_text)
    WHERE verdict = 'valid'
)
SELECT row_id, table_name,
       CASE WHEN verdict <> 'valid' THEN verdict
            WHEN winner IS NULL THEN 'key_exists'
            WHEN winner < row_id THEN 'repeated_key'
            ELSE 'accepted' END AS verdict,
       nullif(winner, row_id) AS first_row_id
FROM stream_quality_gate
LEFT JOIN new_keys USING (row_id)
