-- uses: row_links
SELECT table_name AS child_table, column_name AS child_column, parent_table,
       count(parent_key) AS n_checked,
       count(*) FILTER (NOT has_parent) AS n_orphans,
       count(DISTINCT parent_key) FILTER (NOT has_parent) AS n_missing_keys
FROM declared_columns
LEFT JOIN row_links USING (table_name, column_name, parent_table)
WHERE parent_table IS NOT NULL
GROUP BY ALL
