SELECT seq, order_id, ts, status, struct_pack(lon, lat) AS location,
    row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) = 1 AS is_current
FROM judged_messages
WHERE topic = 'pings' AND reason IS NULL
