SELECT row_number() OVER (ORDER BY ts DESC, seq DESC)::INT AS rank_no, user_id, ts
FROM timed_orders
QUALIFY rank_no <= 50
