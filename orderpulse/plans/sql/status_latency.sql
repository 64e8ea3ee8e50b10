SELECT status,
    list_position(['PLACED_ORDER', 'ORDER_CONFIRMED', 'BEING_PREPARED', 'BEING_COOKED'], status) AS lifecycle_rank,
    n AS order_count, waits[1] AS min_seconds, waits[n * 50 // 100 + 1] AS p50_seconds, list_avg(waits) AS avg_seconds,
    waits[n * 75 // 100 + 1] AS p75_seconds, waits[n * 90 // 100 + 1] AS p90_seconds,
    waits[n * 99 // 100 + 1] AS p99_seconds, waits[n] AS max_seconds
FROM (
    SELECT status, count(*) AS n, list_sort(list(waited)) AS waits
    FROM current_pairs WHERE status NOT IN ('DELIVERED', 'OUT_FOR_DELIVERY') GROUP BY status
)
ORDER BY lifecycle_rank NULLS LAST, status
