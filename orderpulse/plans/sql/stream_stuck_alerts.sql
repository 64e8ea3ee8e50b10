WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS place
    FROM typed_statuses, clock WHERE ts <= now
),
entered AS (
    SELECT order_id, now, min(ts) AS entered_at, min(place) AS place FROM steps WHERE status = 'BEING_COOKED' GROUP BY ALL
)
SELECT e.order_id, entered_at, min(s.ts) AS resolved_at,
    (epoch_us(coalesce(resolved_at, e.now)) - epoch_us(entered_at)) / 1e6 AS seconds_in_status
FROM entered e
LEFT JOIN steps s ON s.order_id = e.order_id AND s.place > e.place AND s.status IS DISTINCT FROM 'BEING_COOKED'
GROUP BY e.order_id, entered_at, e.now
HAVING seconds_in_status > 60
