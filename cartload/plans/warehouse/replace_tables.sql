-- uses: stored_values, declared_columns
SELECT table_name, column_name, position,
       count(key_text) AS n_rows,
       count(key_text) - count(value) AS n_null,
       coalesce(sum(CASE WHEN kind IN ('integer', 'decimal') THEN value::DECIMAL(38,2)
                         WHEN kind = 'date' THEN value::DATE - DATE '1970-01-01'
                         WHEN kind = 'blob' THEN strlen(value)
                         ELSE length(value) END), 0) AS total
FROM declared_columns
LEFT JOIN stored_values USING (table_name, column_name)
GROUP BY ALL
