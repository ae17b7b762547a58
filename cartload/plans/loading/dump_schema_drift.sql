-- uses: dump_statements, declared_columns
WITH definitions AS (
    SELECT source_id, dump_date, defined_table AS table_name, max(line_no) AS opened_at
    FROM dump_statements
    WHERE defined_table IN (SELECT table_name FROM declared_columns)
    GROUP BY ALL
), placed AS (
    SELECT source_id, dump_date, line_no,
           max(line_no) FILTER (defined_table IS NOT NULL OR line LIKE ')%')
               OVER (PARTITION BY source_id, dump_date ORDER BY line_no) AS opened_at,
           regexp_extract(line, '^  `([^`]+)` ([^ ]+?)(?: (NOT|DEFAULT) NULL)?,?$', ['name', 'type', 'mode']) AS part
    FROM dump_statements
), found AS (
    SELECT source_id, dump_date, table_name, part.name AS column_name,
           arg_min(part.type, line_no) AS found_type, arg_min(part.mode = 'NOT', line_no) AS found_required
    FROM placed JOIN definitions USING (source_id, dump_date, opened_at)
    WHERE part.name <> ''
    GROUP BY ALL
)
SELECT source_id, dump_date, table_name, column_name,
       CASE WHEN declared_type IS NULL THEN 'added' WHEN found_type IS NULL THEN 'dropped' ELSE 'changed' END AS drift,
       declared_type, found_type, required AS declared_required, found_required
FROM (SELECT * FROM definitions JOIN declared_columns USING (table_name))
FULL JOIN found USING (source_id, dump_date, table_name, column_name)
WHERE declared_type IS DISTINCT FROM found_type OR required <> found_required
