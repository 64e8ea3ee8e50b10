SELECT order_seq, status_seq, order_id, user_id, price, items, status, ts FROM pairs
