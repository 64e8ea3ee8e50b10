SELECT count(*) AS total_orders, coalesce(sum(price), 0) AS total_price FROM order_events
