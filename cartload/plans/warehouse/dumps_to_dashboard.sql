-- uses: dumped_cells AS raw_cells, judged_cells
WITH valid AS (
    SELECT source_id, table_name, line_no,
           string_agg(lower(rtrim(typed, ' ')), '|' ORDER BY position) FILTER (in_key) AS key_text,
           map(list(column_name), list(lower(rtrim(typed, ' ')))) AS v
    FROM judged_cells
    SEMI JOIN (SELECT source_id, max(dump_date) AS dump_date FROM dump_lines GROUP BY ALL) USING (source_id, dump_date)
    GROUP BY ALL HAVING NOT bool_or(is_missing OR fault IS NOT NULL)
), kept AS (
    SELECT * FROM valid QUALIFY line_no = min(line_no) OVER (PARTITION BY source_id, table_name, key_text)
), labelled AS (
    SELECT d.source_id, o.key_text AS order_number,
           d.v['quantity_ordered']::INT AS quantity, d.v['price_each']::DECIMAL(21,2) AS price,
           unnest(['product_line', 'country']) AS panel, unnest([p.v['product_line'], c.v['country']]) AS label
    FROM kept d
    JOIN kept o ON o.table_name = 'order_headers' AND o.source_id = d.source_id AND o.key_text = d.v['order_number']
    LEFT JOIN kept p ON p.table_name = 'products' AND p.source_id = d.source_id AND p.key_text = d.v['product_code']
    LEFT JOIN kept c ON c.table_name = 'customers' AND c.source_id = d.source_id AND c.key_text = o.v['customer_number']
    WHERE d.table_name = 'orderdetails'
)
SELECT panel, label, count(DISTINCT (source_id, order_number)) AS n_orders,
       sum(quantity)::BIGINT AS units, sum(quantity * price) AS revenue
FROM labelled
GROUP BY ALL
