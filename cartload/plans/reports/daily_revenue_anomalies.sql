-- uses: sold_lines, order_days
WITH daily AS (
    SELECT g.country_key, g.calendar_date, coalesce(sum(s.revenue), 0) AS revenue
    FROM (
        SELECT country_key, unnest((SELECT days FROM order_days)) AS calendar_date FROM sold_lines GROUP BY country_key
    ) g
    LEFT JOIN sold_lines s ON s.country_key IS NOT DISTINCT FROM g.country_key AND s.order_date = g.calendar_date
    GROUP BY ALL
), compared AS (
    SELECT *, list(revenue) OVER (
        PARTITION BY country_key, isodow(calendar_date) ORDER BY calendar_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM daily QUALIFY len(earlier) = 7
), centred AS (
    SELECT *, list_sort(earlier)[4] AS baseline FROM compared
)
SELECT country_key, calendar_date, revenue, baseline,
       list_sort(list_transform(earlier, lambda v: abs(v - baseline)))[4] AS spread
FROM centred
WHERE spread > 0 AND abs(revenue - baseline) > 6 * spread
