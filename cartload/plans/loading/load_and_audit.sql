-- uses: dumped_cells AS raw_cells, judged_cells, dump_holdings
WITH stored AS (
    SELECT *, lower(rtrim(lenient, ' ')) AS folded
    FROM judged_cells JOIN dump_holdings USING (source_id, dump_date, table_name)
    WHERE is_current
), row_keys AS (
    SELECT source_id, table_name, line_no, string_agg(folded, '|' ORDER BY position) AS key_text,
           string_agg(column_name, ',' ORDER BY position) AS column_names
    FROM stored WHERE in_key GROUP BY ALL
)
SELECT source_id, table_name, 'primary_key' AS rule, column_names, count(*) - count(DISTINCT key_text) AS n_violations
FROM row_keys GROUP BY ALL HAVING n_violations > 0
UNION ALL
SELECT source_id, table_name, 'not_null', column_name, count(*)
FROM stored WHERE required AND lenient IS NULL GROUP BY ALL
UNION ALL
SELECT s.source_id, s.table_name, 'foreign_key', column_name, count(*)
FROM stored s
ANTI JOIN row_keys k ON k.source_id = s.source_id AND k.table_name = s.parent_table AND k.key_text = s.folded
WHERE parent_table IS NOT NULL AND folded IS NOT NULL
GROUP BY ALL
