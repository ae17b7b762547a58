-- uses: dump_holdings
SELECT source_id, table_name, dump_date, count(*) OVER (PARTITION BY source_id, table_name) AS n_files,
       n_rows, n_rejected
FROM dump_holdings
WHERE is_declared
QUALIFY is_current
