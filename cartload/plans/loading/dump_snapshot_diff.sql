-- uses: dumped_cells, dump_holdings
WITH steps AS (
    SELECT source_id, dump_date AS later, lag(dump_date) OVER (PARTITION BY source_id ORDER BY dump_date) AS earlier
    FROM (SELECT DISTINCT source_id, dump_date FROM dump_lines)
), compared AS (
    SELECT s.source_id, earlier, later, table_name
    FROM steps s JOIN dump_holdings h ON h.source_id = s.source_id AND h.dump_date IN (earlier, later)
    GROUP BY ALL HAVING count(*) = 2
), keyed AS (
    SELECT source_id, dump_date, table_name, line_no,
           string_agg(lower(rtrim(raw_value, ' ')), '|' ORDER BY position) AS key_text
    FROM dumped_cells WHERE in_key
    GROUP BY ALL HAVING count(raw_value) = count(*)
), cells AS (
    SELECT * FROM (SELECT source_id, dump_date, table_name, key_text, min(line_no) AS line_no FROM keyed GROUP BY ALL)
    JOIN dumped_cells USING (source_id, dump_date, table_name, line_no)
    JOIN compared USING (source_id, table_name)
)
SELECT source_id, later AS dump_date, table_name, key_text,
       CASE WHEN count(a.line_no) = 0 THEN 'insert'
            WHEN count(b.line_no) = 0 THEN 'delete'
            ELSE 'update' END AS change_kind,
       string_agg(a.column_name, ',' ORDER BY position) FILTER (b.line_no IS NOT NULL) AS changed_columns
FROM (SELECT * FROM cells WHERE dump_date = earlier) a
FULL JOIN (SELECT * FROM cells WHERE dump_date = later) b USING (source_id, later, table_name, key_text, position)
WHERE a.raw_value IS DISTINCT FROM b.raw_value
GROUP BY source_id, later, table_name, key_text
