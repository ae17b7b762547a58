-- The rows of `raw_cells` with each value's fault, its typed text, and the text that a non-strict load stores.
WITH limited AS (
    SELECT *,
           trim(raw_value, ' ') AS bare,
           try_cast(regexp_extract(declared_type, '^varchar\((\d+)\)$', 1) AS INT) AS max_length,
           CASE declared_type
               WHEN 'smallint' THEN ['-32768', '32767']
               WHEN 'int' THEN ['-2147483648', '2147483647']
               WHEN 'bigint' THEN ['-9223372036854775808', '9223372036854775807']
               WHEN 'decimal(10,2)' THEN ['-99999999.99', '99999999.99']
           END AS limits,
           CASE kind WHEN 'integer' THEN '0' WHEN 'decimal' THEN '0.00' WHEN 'date' THEN NULL ELSE '' END AS zero
    FROM raw_cells
), judged AS (
    SELECT *,
           CASE WHEN length(raw_value) > max_length THEN 'too_long'
                WHEN kind = 'integer' AND NOT regexp_full_match(bare, '[+-]?[0-9]+') THEN 'unparseable'
                WHEN kind = 'decimal' AND NOT regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'unparseable'
                WHEN kind = 'date' AND (length(bare) <> 10 OR bare <> coalesce(try_cast(bare AS DATE)::VARCHAR, ''))
                    THEN 'unparseable'
                WHEN raw_value IS NOT NULL AND limits IS NOT NULL AND (
                    try_cast(bare AS DECIMAL(38,2)) BETWEEN limits[1]::DECIMAL(38,2) AND limits[2]::DECIMAL(38,2)
                ) IS NOT TRUE THEN 'out_of_range'
           END AS fault
    FROM limited
)
SELECT *,
       required AND raw_value IS NULL AS is_missing,
       CASE WHEN fault IN ('unparseable', 'out_of_range') THEN NULL
            WHEN kind = 'integer' THEN try_cast(bare AS BIGINT)::VARCHAR
            WHEN kind = 'decimal' THEN try_cast(bare AS DECIMAL(38,2))::VARCHAR
            WHEN kind = 'date' THEN bare
            ELSE raw_value END AS typed,
       CASE WHEN fault = 'too_long' THEN left(raw_value, max_length)
            WHEN fault = 'out_of_range' THEN if(bare LIKE '-%', limits[1], limits[2])
            WHEN fault = 'unparseable' OR is_missing THEN zero
            ELSE typed END AS lenient
FROM judged
