-- uses: dump_tuples
SELECT source_id, dump_date, line_no, position::INT AS position, table_name, column_name,
       CASE WHEN literal = 'NULL' THEN NULL
            WHEN literal NOT LIKE '''%' THEN literal
            ELSE coalesce(array_to_string(list_transform(
                regexp_extract_all(literal[2:-2], $$(?s)\\.|''|[^'\\]+$$),
                lambda piece: CASE WHEN piece = '\n' THEN chr(10)
                                   WHEN piece = '\r' THEN chr(13)
                                   WHEN piece = '\t' THEN chr(9)
                                   WHEN piece[1] IN ('\', '''') THEN piece[2:]
                                   ELSE piece END
            ), ''), '') END AS raw_value
FROM (
    SELECT source_id, dump_date, line_no, table_name,
           generate_subscripts(literals, 1) AS position,
           unnest(column_names) AS column_name,
           unnest(literals) AS literal
    FROM dump_tuples WHERE reason IS NULL
)
