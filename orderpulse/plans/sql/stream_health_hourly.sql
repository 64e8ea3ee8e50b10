SELECT source, date_trunc('hour', arrived) AS hour_start, count(*) AS row_count,
    count(*) - count(ts) AS unreadable_count, count(ts) FILTER (seq > first_seq) AS repeat_count,
    count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 60) AS over_minute_count,
    count(*) FILTER (delay > 14400) AS over_grace_count, max(delay) AS max_lag_seconds
FROM (
    SELECT *, (epoch_us(arrived) - epoch_us(ts)) / 1e6 AS delay,
        min(seq) OVER (PARTITION BY source, order_id, ts) AS first_seq
    FROM (
        SELECT 'orders' AS source, seq, order_id, ts, arrived FROM typed_orders
        UNION ALL SELECT 'statuses', seq, order_id, ts, arrived FROM typed_statuses
        UNION ALL SELECT 'pings', seq, order_id, ts, arrived FROM typed_pings
    )
)
GROUP BY ALL
