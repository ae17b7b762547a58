-- The raw value of every declared column in every loadable tuple line.
-- uses: dump_ingest, declared_columns
SELECT source_id, dump_date, line_no, declared_columns.*, raw_value
FROM (SELECT DISTINCT source_id, dump_date, line_no, table_name FROM dump_ingest)
JOIN declared_columns USING (table_name)
LEFT JOIN (
    SELECT source_id, dump_date, line_no, column_name, first(raw_value ORDER BY position) AS raw_value
    FROM dump_ingest GROUP BY ALL
) USING (source_id, dump_date, line_no, column_name)
