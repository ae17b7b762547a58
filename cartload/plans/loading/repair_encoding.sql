-- An invalid line is cut, in hex, into whole characters, cut-off sequences and stray bytes.
SELECT source_id, dump_date, line_no,
       coalesce(try(decode(line_bytes)), array_to_string(list_transform(
           regexp_extract_all(
               hex(line_bytes),
               '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|E[1-9ABCEF][89AB]|ED[89]).(?:[89AB].)?'
               || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|..'
           ),
           lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
       ), '')) AS line_text,
       try(decode(line_bytes)) IS NULL AS repaired
FROM dump_lines
