-- uses: staged_cells
SELECT table_name, column_name,
       count(row_id) AS n_rows,
       count(row_id) - count(raw_value) AS n_violations,
       count(row_id) - count(cell) AS n_omitted
FROM declared_columns d
LEFT JOIN staged_cells USING (table_name, column_name)
WHERE d.required
GROUP BY ALL
