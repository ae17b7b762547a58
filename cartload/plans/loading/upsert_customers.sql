-- uses: staged_cells AS raw_cells, judged_cells
WITH valid AS (
    SELECT row_id, list(typed ORDER BY position) AS v
    FROM judged_cells WHERE table_name = 'customers'
    GROUP BY row_id HAVING NOT bool_or(is_missing OR fault IS NOT NULL)
), winners AS (
    SELECT * FROM customers WHERE false
    UNION ALL
    SELECT v[1]::BIGINT, v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11],
           v[12]::BIGINT, v[13]::DECIMAL(10,2)
    FROM valid QUALIFY row_id = max(row_id) OVER (PARTITION BY v[1])
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM customers
)
SELECT *, if(customer_number IN (SELECT customer_number FROM customers), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM customers ANTI JOIN changed USING (customer_number)
