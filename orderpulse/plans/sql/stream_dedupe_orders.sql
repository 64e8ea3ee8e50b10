SELECT order_id, seq, ts, user_id, price, items FROM distinct_orders
