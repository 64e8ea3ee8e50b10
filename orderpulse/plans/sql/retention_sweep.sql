SELECT table_name, ts::DATE AS event_date, count(*) AS rows_before,
    count(*) FILTER (ts >= now - INTERVAL 24 HOUR) AS rows_kept
FROM clock, (
    SELECT 'orders' AS table_name, ts FROM timed_orders
    UNION ALL SELECT 'order_items_enriched', ts FROM order_lines WHERE ts IS NOT NULL
    UNION ALL SELECT 'orders_enriched', ts FROM pairs
    UNION ALL SELECT 'delivery_statuses', ts FROM positions
)
GROUP BY ALL
