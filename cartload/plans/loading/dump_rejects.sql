-- uses: dump_tuples
SELECT source_id, dump_date, line_no, table_name, reason,
       len(column_names)::INT AS n_columns,
       if(reason = 'wrong_count', len(literals), NULL)::INT AS n_values,
       octet_length(line_bytes)::INT AS n_bytes
FROM dump_tuples
JOIN dump_lines USING (source_id, dump_date, line_no)
WHERE reason IS NOT NULL
