-- Every dump line as text, with the table that it opens a definition of or is a header for.
-- uses: repair_encoding
SELECT source_id, dump_date, line_no,
       rtrim(line_text, ' ' || chr(13)) AS line,
       nullif(regexp_extract(line, '^CREATE TABLE `([^`]+)` \($', 1), '') AS defined_table,
       CASE WHEN regexp_full_match(line, '(?i)\s*insert\s+into\s*`[^`]+`\s*\(\s*`[^`]+`(\s*,\s*`[^`]+`)*\s*\)\s*values')
            THEN regexp_extract_all(line, '`([^`]+)`', 1) END AS header_names
FROM repair_encoding
