-- Every non-null foreign key value, as a link from a row to the key that it asks for.
-- uses: stored_values, declared_columns
SELECT table_name, column_name, key_text, parent_table,
       lower(rtrim(value, ' ')) AS parent_key,
       EXISTS (
           SELECT 1 FROM stored_values p WHERE p.table_name = parent_table AND p.key_text = lower(rtrim(c.value, ' '))
       ) AS has_parent
FROM stored_values c
JOIN declared_columns USING (table_name, column_name)
WHERE parent_table IS NOT NULL AND value IS NOT NULL
