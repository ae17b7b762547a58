-- uses: dump_holdings
SELECT source_id, e.dump_date, table_name, expected_rows AS expected, n_rows AS actual,
       CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS presence,
       n_rows IS NOT DISTINCT FROM expected_rows AS passed
FROM expected_counts e
LEFT JOIN (SELECT * FROM dump_holdings WHERE is_current AND is_declared) USING (source_id, table_name)
QUALIFY e.dump_date = max(e.dump_date) OVER (PARTITION BY source_id)
