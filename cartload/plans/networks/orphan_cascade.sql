-- uses: row_links
WITH RECURSIVE removed AS (
    SELECT table_name, key_text, [(table_name, key_text)] AS trail FROM row_links WHERE NOT has_parent
    UNION
    SELECT c.table_name, c.key_text, list_append(r.trail, (c.table_name, c.key_text))
    FROM removed r JOIN row_links c ON c.parent_table = r.table_name AND c.parent_key = r.key_text
    WHERE NOT list_contains(r.trail, (c.table_name, c.key_text))
)
SELECT table_name, key_text, min(len(trail))::INT AS removed_in FROM removed GROUP BY ALL
