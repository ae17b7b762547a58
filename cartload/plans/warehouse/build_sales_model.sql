-- uses: sold_lines, dim_dates
SELECT 'fact_sales' AS table_name, count(*) AS n_rows FROM sold_lines
UNION ALL SELECT 'dim_customers', count(*) FROM customers
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'dim_dates', count(*) FROM dim_dates
