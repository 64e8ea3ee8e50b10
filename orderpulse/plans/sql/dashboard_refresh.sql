SELECT panel, label, figure::DOUBLE AS figure
FROM (
    SELECT 'orders_overview' AS panel, 'total' AS label, total_orders AS figure FROM {orders_overview}
    UNION ALL SELECT 'period_summary', 'revenue', current_revenue FROM {period_summary}
    UNION ALL SELECT 'orders_per_minute', strftime(minute_start, '%Y-%m-%d %H:%M'), revenue FROM {orders_per_minute}
    UNION ALL SELECT 'popular_items', name, quantity FROM {popular_items}
    UNION ALL SELECT 'popular_categories', category, quantity FROM {popular_categories}
    UNION ALL SELECT 'status_latency', status, p50_seconds FROM {status_latency}
    UNION ALL (SELECT 'stuck_orders', order_id, seconds_in_status FROM {stuck_orders} ORDER BY ts, order_id LIMIT 5)
    UNION ALL SELECT 'delayed_in_area', order_id, delivery_lat FROM {delayed_in_area}
)
WHERE EXISTS {recent_orders}
