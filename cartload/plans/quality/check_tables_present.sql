-- uses: dump_holdings, declared_columns
SELECT source_id, dump_date, table_name,
       CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (
    SELECT source_id, dump_date, unnest((SELECT list(DISTINCT table_name) FROM declared_columns)) AS table_name
    FROM (SELECT DISTINCT source_id, dump_date FROM dump_lines)
)
LEFT JOIN dump_holdings USING (source_id, dump_date, table_name)
