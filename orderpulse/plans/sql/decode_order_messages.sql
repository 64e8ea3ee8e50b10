SELECT seq, order_id, ts,
    try_cast(regexp_extract(body ->> '$.userId', '^-?\d+$') AS BIGINT) AS user_id,
    try_cast(json_extract(body, '$.price')::VARCHAR AS DOUBLE) AS price,
    CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN [
        CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(
            product_id := CASE WHEN json_type(e, '$.productId') = 'VARCHAR' THEN e ->> '$.productId' END,
            quantity := try_cast(regexp_extract(json_extract(e, '$.quantity')::VARCHAR, '^-?\d+$') AS INT),
            price := try_cast(json_extract(e, '$.price')::VARCHAR AS DOUBLE)) END
        FOR e IN json_extract(body, '$.items[*]')] END AS items,
    lat AS delivery_lat, lon AS delivery_lon
FROM judged_messages
WHERE topic = 'orders' AND reason IS NULL
