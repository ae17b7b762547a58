-- The rows of `count_checks`, summed up for each dump.
SELECT source_id, dump_date,
       count(*) FILTER (passed) AS n_passed,
       count(*) AS n_total,
       coalesce(string_agg(
           table_name || ': ' || coalesce('got ' || actual, 'missing') || ', expected ' || expected,
           '; ' ORDER BY table_name
       ) FILTER (NOT passed), '') AS failures,
       bool_and(passed) AS passed
FROM count_checks
GROUP BY ALL
