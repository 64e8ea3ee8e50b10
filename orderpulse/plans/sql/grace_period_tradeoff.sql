-- An order's first window ends one second after the whole second of its time, and its last 60 seconds after.
SELECT grace::DOUBLE AS grace_seconds, count(*) AS order_count,
    count(*) FILTER (behind >= grace + 1 AND behind < grace + 60) AS partly_lost,
    count(*) FILTER (behind >= grace + 60) AS wholly_lost
FROM unnest([0, 10, 60, 300, 3600, 14400]) AS g(grace), (
    SELECT (epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(date_trunc('second', ts))) / 1e6 AS behind
    FROM timed_orders
)
GROUP BY grace
