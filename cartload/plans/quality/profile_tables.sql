-- uses: stored_values, declared_columns
WITH sortable AS (
    SELECT *, if(kind IN ('integer', 'decimal'), try_cast(value AS DECIMAL(38,2)), 0) AS size
    FROM declared_columns LEFT JOIN stored_values USING (table_name, column_name)
)
SELECT table_name, column_name,
       count(key_text) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       first(value ORDER BY size, value) FILTER (value IS NOT NULL) AS min_value,
       last(value ORDER BY size, value) FILTER (value IS NOT NULL) AS max_value
FROM sortable
GROUP BY ALL
