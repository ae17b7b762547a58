-- uses: validate_row_counts AS count_checks, summed_checks
SELECT * FROM summed_checks
