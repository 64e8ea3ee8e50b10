SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, order_id)::INT AS rank_no,
    order_id, price, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text
FROM current_pairs
WHERE user_id IS NOT NULL
QUALIFY rank_no <= 50
