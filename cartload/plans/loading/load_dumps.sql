-- uses: dumped_cells AS raw_cells, judged_cells, dump_holdings
SELECT source_id, table_name, dump_date, line_no,
       string_agg(coalesce(lenient, '<null>'), '|' ORDER BY position) AS row_text
FROM judged_cells
JOIN dump_holdings USING (source_id, dump_date, table_name)
WHERE is_current
GROUP BY ALL
