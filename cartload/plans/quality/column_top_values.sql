-- uses: stored_values, declared_columns
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, value_key)::INT AS position,
       value_key, n_rows, n_spellings
FROM (
    SELECT table_name, column_name, lower(rtrim(value, ' ')) AS value_key,
           count(*) AS n_rows, count(DISTINCT value) AS n_spellings
    FROM stored_values JOIN declared_columns USING (table_name, column_name)
    WHERE kind = 'varchar' AND value IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
