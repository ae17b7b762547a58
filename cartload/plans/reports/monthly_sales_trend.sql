-- uses: sold_lines
WITH months AS (
    SELECT line_key, unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM sold_lines GROUP BY line_key
), monthly AS (
    SELECT m.line_key, m.order_month, coalesce(sum(s.revenue), 0) AS revenue
    FROM months m LEFT JOIN sold_lines s ON s.line_key IS NOT DISTINCT FROM m.line_key AND s.order_month = m.order_month
    GROUP BY ALL
)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.line_key, year(m.order_month) ORDER BY m.order_month) AS ytd_revenue,
       m.revenue / nullif(y.revenue, 0) AS yoy_ratio
FROM monthly m
LEFT JOIN monthly y ON y.line_key IS NOT DISTINCT FROM m.line_key AND y.order_month = m.order_month - INTERVAL 1 YEAR
