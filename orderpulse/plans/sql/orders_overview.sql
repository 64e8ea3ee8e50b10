SELECT count(*) AS total_orders,
    count(*) FILTER (band = 1) AS current_orders, coalesce(sum(price) FILTER (band = 1), 0) AS current_revenue,
    count(*) FILTER (band = 2) AS previous_orders, coalesce(sum(price) FILTER (band = 2), 0) AS previous_revenue
FROM (
    SELECT price, CASE WHEN ts > now - INTERVAL 1 MINUTE THEN 1 WHEN ts > now - INTERVAL 2 MINUTE THEN 2 END AS band
    FROM timed_orders, clock
)
