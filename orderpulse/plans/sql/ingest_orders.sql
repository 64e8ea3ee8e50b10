SELECT seq, order_id, user_id, price, items, lat AS delivery_lat, lon AS delivery_lon,
    len(items)::INT AS products_ordered,
    IF(items IS NULL, NULL, coalesce(list_sum([e.quantity FOR e IN items]), 0))::BIGINT AS total_quantity,
    ts, date_trunc('minute', ts) AS ts_minute, date_trunc('hour', ts) AS ts_hour
FROM timed_orders
