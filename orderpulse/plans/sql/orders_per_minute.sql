SELECT date_trunc('minute', ts) AS minute_start, count(*) AS order_count, coalesce(sum(price), 0) AS revenue,
    revenue / order_count AS avg_order_value
FROM timed_orders, clock
WHERE ts > now - INTERVAL 1 HOUR
GROUP BY minute_start
ORDER BY minute_start DESC
LIMIT 60
