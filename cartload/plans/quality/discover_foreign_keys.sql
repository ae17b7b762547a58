-- uses: stored_values, declared_columns
WITH candidates AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS n_values
    FROM (
        SELECT DISTINCT table_name, column_name, kind, in_key, lower(rtrim(value, ' ')) AS folded
        FROM stored_values JOIN declared_columns USING (table_name, column_name)
        WHERE kind IN ('integer', 'varchar') AND value IS NOT NULL
    )
)
SELECT c.table_name AS child_table, c.column_name AS child_column, k.table_name AS parent_table,
       c.n_values, count(*) AS n_found, count(*) / c.n_values AS containment
FROM candidates c
JOIN candidates k USING (kind, folded)
WHERE k.in_key AND k.table_name NOT IN ('orderdetails', 'payments')
  AND (c.table_name <> k.table_name OR c.column_name <> k.column_name)
GROUP BY c.table_name, c.column_name, k.table_name, c.n_values
HAVING 2 * count(*) >= c.n_values
