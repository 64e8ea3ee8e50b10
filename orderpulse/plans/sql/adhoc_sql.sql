SELECT table_name, label, count(*) AS row_count, max(ts) AS last_ts
FROM clock, (
    SELECT 'orders' AS table_name, NULL AS label, ts FROM timed_orders
    UNION ALL SELECT 'order_items_enriched', product.category, ts FROM order_lines
    UNION ALL SELECT 'orders_enriched', status, ts FROM current_pairs
    UNION ALL SELECT 'delivery_statuses', status, ts FROM current_positions
)
WHERE ts >= now - INTERVAL 1 DAY
GROUP BY ALL
