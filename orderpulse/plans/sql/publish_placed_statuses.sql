SELECT seq, order_id, created_at AS updated_at, 'PLACED_ORDER' AS status FROM order_events
