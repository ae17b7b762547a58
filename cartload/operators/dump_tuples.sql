-- Every tuple line with its header, its literals and the reason, if any, why it cannot be loaded.
-- uses: dump_statements
WITH tuples AS (
    SELECT source_id, dump_date, line_no,
           regexp_full_match(
               line,
               replace('(?s)\(V(,V)*\)[,;]', 'V', $$(NULL|-?[0-9]+(\.[0-9]+)?|'([^'\\]|\\.|'')*')$$)
           ) AS well_formed,
           regexp_extract_all(line, $$(?s)NULL|-?[0-9]+(?:\.[0-9]+)?|'(?:[^'\\]|\\.|'')*'$$) AS literals
    FROM dump_statements
    WHERE line LIKE '(%'
)
SELECT t.source_id, t.dump_date, t.line_no, t.literals,
       h.header_names[1] AS table_name,
       h.header_names[2:] AS column_names,
       CASE WHEN h.header_names IS NULL THEN 'no_header'
            WHEN NOT t.well_formed THEN 'malformed'
            WHEN len(t.literals) <> len(column_names) THEN 'wrong_count' END AS reason
FROM tuples t
ASOF LEFT JOIN (SELECT * FROM dump_statements WHERE header_names IS NOT NULL) h
    ON t.source_id = h.source_id AND t.dump_date = h.dump_date AND t.line_no > h.line_no
