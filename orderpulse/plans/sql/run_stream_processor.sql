SELECT 'order_count_store' AS output_name, count(*) AS row_count, coalesce(sum(order_count), 0)::DOUBLE AS total
FROM {order_window_stores}
UNION ALL SELECT 'revenue_store', count(*), coalesce(sum(revenue), 0) FROM {order_window_stores}
UNION ALL SELECT 'total_orders_store', 1, count(*) FROM order_events
UNION ALL SELECT 'enriched_order_items', count(*), coalesce(sum(quantity), 0) FROM order_lines
UNION ALL SELECT 'enriched_orders', count(*), coalesce(sum(price), 0) FROM pairs
