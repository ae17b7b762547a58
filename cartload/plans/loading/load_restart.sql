-- uses: dump_holdings
SELECT source_id, dump_date, table_name, n_rows, first_line, last_line, is_current,
       if(is_current, n_rows, 0) AS n_stored
FROM dump_holdings
WHERE is_declared
