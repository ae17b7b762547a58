-- uses: row_links
WITH RECURSIVE below AS (
    SELECT 'customers' AS table_name, customer_number::VARCHAR AS key_text FROM customers WHERE customer_number % 20 = 0
    UNION
    SELECT c.table_name, c.key_text
    FROM below b JOIN row_links c ON c.parent_table = b.table_name AND c.parent_key = b.key_text
), chosen AS (
    SELECT * FROM below
    UNION
    SELECT parent_table, parent_key FROM chosen JOIN row_links USING (table_name, key_text) WHERE has_parent
)
SELECT * FROM chosen
