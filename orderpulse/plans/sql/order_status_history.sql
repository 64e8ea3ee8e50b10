SELECT order_id, version_no, status, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text FROM pairs
