WITH steps AS (
    SELECT lag(status) OVER life AS from_status, status AS to_status,
        (epoch_us(ts) - epoch_us(lag(ts) OVER life)) / 1e6 AS seconds
    FROM (
        SELECT order_id, ts, status, min(seq) AS seq
        FROM typed_statuses WHERE ts IS NOT NULL AND status IS NOT NULL GROUP BY ALL
    )
    WINDOW life AS (PARTITION BY order_id ORDER BY ts, seq)
)
SELECT from_status, to_status,
    coalesce(list_position(lifecycle, to_status) - list_position(lifecycle, from_status) = 1, false) AS is_regular,
    n AS transition_count, list_avg(times) AS avg_seconds, times[n * 50 // 100 + 1] AS p50_seconds,
    times[n * 90 // 100 + 1] AS p90_seconds, times[n * 99 // 100 + 1] AS p99_seconds, times[n] AS max_seconds
FROM (
    SELECT from_status, to_status, count(*) AS n, list_sort(list(seconds)) AS times
    FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
), (
    SELECT ['PLACED_ORDER', 'ORDER_CONFIRMED', 'BEING_PREPARED', 'BEING_COOKED', 'OUT_FOR_DELIVERY', 'DELIVERED']
) AS l(lifecycle)
