SELECT date_trunc('second', ts) - to_seconds(back) AS window_start, window_start + INTERVAL 60 SECOND AS window_end,
    count(*) AS order_count, coalesce(sum(price), 0) AS revenue
FROM timed_orders, range(60) AS r(back)
GROUP BY window_start
