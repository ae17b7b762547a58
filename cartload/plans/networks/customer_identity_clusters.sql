WITH RECURSIVE traits AS (
    SELECT customer_number, [regexp_replace(phone, '[^0-9]', '', 'g')] AS trait
    FROM customers WHERE length(trait[1]) >= 7
    UNION ALL
    SELECT customer_number, list_transform([country, city, address_line1], lambda part: lower(rtrim(part, ' ')))
    FROM customers WHERE rtrim(address_line1, ' ') <> ''
), links AS (
    SELECT DISTINCT a.customer_number, b.customer_number AS neighbour FROM traits a JOIN traits b USING (trait)
), reach AS (
    SELECT customer_number, customer_number AS origin FROM customers
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (customer_number) WHERE origin < neighbour
)
SELECT customer_number, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY customer_number
