-- uses: stored_values, declared_columns
SELECT table_name,
       '(' || string_agg(
           CASE WHEN value IS NULL THEN 'NULL'
                WHEN kind = 'integer' THEN value
                ELSE '''' || replace(replace(
                    regexp_replace(value, $$([\\'"])$$, '\\\1', 'g'), chr(13), '\r'), chr(10), '\n'
                ) || ''''
           END, ',' ORDER BY position
       ) || ')' AS tuple_text
FROM stored_values
JOIN declared_columns USING (table_name, column_name)
GROUP BY table_name, key_text
