WITH stays AS (
    SELECT status, ts, lead(ts, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY ts, seq) AS next_ts
    FROM typed_statuses WHERE ts IS NOT NULL
),
grid AS (
    SELECT now - to_minutes(back) AS as_of, status
    FROM clock, range(1440) AS r(back),
        unnest(['PLACED_ORDER', 'ORDER_CONFIRMED', 'BEING_PREPARED', 'BEING_COOKED']) AS s(status)
)
SELECT as_of, g.status, count(ts) AS open_orders, count(*) FILTER (ts < as_of - INTERVAL 60 SECOND) AS stuck_count
FROM grid g LEFT JOIN stays s ON s.status = g.status AND ts <= as_of AND as_of < next_ts
GROUP BY as_of, g.status
