SELECT customer_number,
       country, lower(rtrim(country, ' ')) AS country_key,
       min(rtrim(country, ' ')) OVER (PARTITION BY country_key) AS country_label,
       city, lower(rtrim(city, ' ')) AS city_key,
       min(rtrim(city, ' ')) OVER (PARTITION BY city_key) AS city_label
FROM customers
