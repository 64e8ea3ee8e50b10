SELECT current_orders, previous_orders, current_orders - previous_orders AS orders_delta,
    current_revenue, previous_revenue, current_revenue - previous_revenue AS revenue_delta,
    current_revenue / greatest(current_orders, 1) AS current_avg_value,
    previous_revenue / greatest(previous_orders, 1) AS previous_avg_value,
    current_avg_value - previous_avg_value AS avg_value_delta
FROM {orders_overview}
