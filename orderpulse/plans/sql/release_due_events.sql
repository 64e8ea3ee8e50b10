SELECT source, seq, order_id, ts, CASE WHEN poll <= now THEN poll END AS released_at
FROM clock, (
    SELECT *, time_bucket(INTERVAL 10 SECOND, greatest(ts, arrived)) + INTERVAL 10 SECOND AS poll
    FROM (
        SELECT 'statuses' AS source, seq, order_id, ts, arrived FROM typed_statuses
        UNION ALL SELECT 'pings', seq, order_id, ts, arrived FROM typed_pings
    )
    WHERE ts IS NOT NULL
)
