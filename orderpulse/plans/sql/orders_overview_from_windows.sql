SELECT min(window_start) FILTER (is_current) AS current_start,
    arg_min(order_count, window_start) FILTER (is_current) AS current_orders,
    arg_min(revenue, window_start) FILTER (is_current) AS current_revenue,
    min(window_start) FILTER (is_previous) AS previous_start,
    arg_min(order_count, window_start) FILTER (is_previous) AS previous_orders,
    arg_min(revenue, window_start) FILTER (is_previous) AS previous_revenue,
    (SELECT count(*) FROM order_events) AS total_orders
FROM (
    SELECT *, window_start BETWEEN now - INTERVAL 60 SECOND AND now AS is_current,
        window_start BETWEEN now - INTERVAL 120 SECOND AND now - INTERVAL 60 SECOND AS is_previous
    FROM {order_window_stores}, clock
)
