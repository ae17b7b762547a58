-- DuckDB's edit distance counts bytes, so each pair's characters are first numbered and written as one byte each.
WITH named AS (
    SELECT customer_number, lower(rtrim(country, ' ')) AS country_key, lower(rtrim(city, ' ')) AS city_key,
           regexp_extract_all(lower(rtrim(customer_name, ' ')), '(?s).') AS letters
    FROM customers WHERE rtrim(customer_name, ' ') <> ''
)
SELECT a.customer_number AS customer_a, b.customer_number AS customer_b,
       levenshtein(
           array_to_string(list_transform(a.letters, lambda c: chr(list_position(a.letters || b.letters, c))), ''),
           array_to_string(list_transform(b.letters, lambda c: chr(list_position(a.letters || b.letters, c))), '')
       )::INT AS distance
FROM named a
JOIN named b USING (country_key, city_key)
WHERE a.customer_number < b.customer_number AND distance <= 2
