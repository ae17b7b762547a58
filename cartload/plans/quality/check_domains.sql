-- uses: staged_cells AS raw_cells, judged_cells
SELECT table_name, column_name, fault AS rule, count(row_id) AS n_violations, min(row_id) AS first_row_id
FROM declared_columns
JOIN (
    VALUES ('varchar', 'too_long'), ('date', 'unparseable'),
           ('integer', 'unparseable'), ('integer', 'out_of_range'),
           ('decimal', 'unparseable'), ('decimal', 'out_of_range')
) AS rules(kind, fault) USING (kind)
LEFT JOIN judged_cells USING (table_name, column_name, fault)
GROUP BY ALL
