SELECT order_id, user_id, price, items, status, ts FROM current_pairs
