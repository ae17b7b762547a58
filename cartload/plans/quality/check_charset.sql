-- uses: staged_cells
SELECT table_name, column_name, count(*) AS n_rows, sum(n)::BIGINT AS n_characters, min(row_id) AS first_row_id
FROM (
    SELECT *, length(regexp_replace(raw_value, '[\x00-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]+', '', 'g')) AS n
    FROM staged_cells WHERE kind IN ('varchar', 'text')
)
WHERE n > 0
GROUP BY ALL
