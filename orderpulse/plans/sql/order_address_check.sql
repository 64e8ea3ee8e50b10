SELECT order_id, user_id, ts, account_lat, account_lon,
    2 * 6371008.8 * asin(sqrt(abs(pow(sin(radians(lat - account_lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(account_lat)) * pow(sin(radians(lon - account_lon) / 2), 2)))) AS distance_m
FROM (
    SELECT o.*, IF(c.seq IS NULL, u.lat, c.row_after.lat) AS account_lat,
        IF(c.seq IS NULL, u.lon, c.row_after.lon) AS account_lon
    FROM distinct_orders o
    LEFT JOIN shop_users u ON u.user_id = o.user_id
    LEFT JOIN user_changes c ON c.user_id = o.user_id AND c.ts_ms * 1000 <= epoch_us(o.ts)
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.ts_ms DESC, c.seq DESC) = 1
)
WHERE abs(account_lat) <= 90 AND distance_m > 200
