-- uses: dump_holdings
SELECT source_id, dump_date, table_name, expected_rows AS expected, n_rows AS actual,
       CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS presence,
       n_rows IS NOT DISTINCT FROM expected_rows AS passed
FROM expected_counts
LEFT JOIN dump_holdings USING (source_id, dump_date, table_name)
