WITH minutes AS (
    SELECT date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS minute_end,
        count(*) AS n, sum(price) AS revenue
    FROM timed_orders GROUP BY ALL
)
SELECT coalesce(c.minute_end, p.minute_end + INTERVAL 1 MINUTE) AS as_of,
    coalesce(c.n, 0) AS current_orders, coalesce(p.n, 0) AS previous_orders,
    current_orders - previous_orders AS orders_delta,
    coalesce(c.revenue, 0) AS current_revenue, coalesce(p.revenue, 0) AS previous_revenue,
    coalesce(c.revenue / c.n, 0) AS current_avg_value, coalesce(p.revenue / p.n, 0) AS previous_avg_value
FROM minutes c FULL JOIN minutes p ON c.minute_end = p.minute_end + INTERVAL 1 MINUTE
