WITH trips AS (
    SELECT order_id, departure, radians(d.lat) AS lat2, radians(d.lon) AS lon2, radians(k.lat) AS lat1,
        radians(k.lon) AS lon1, greatest(metres / 6371008.8, 1e-15) AS angle, floor(metres * 3.6 / 150)::INT AS n
    FROM first_sent_orders
    JOIN (
        SELECT order_id, min(ts) AS departure
        FROM typed_statuses WHERE status = 'OUT_FOR_DELIVERY' AND ts IS NOT NULL GROUP BY ALL
    ) USING (order_id)
    JOIN shop_users u USING (user_id)
    JOIN kitchen_distances d ON d.lat = u.lat::DOUBLE AND d.lon = u.lon::DOUBLE, kitchen k
),
vectors AS (
    SELECT *, sin(angle * (1 - step / (n + 1))) AS a, sin(angle * step / (n + 1)) AS b,
        a * cos(lat1) * cos(lon1) + b * cos(lat2) * cos(lon2) AS x,
        a * cos(lat1) * sin(lon1) + b * cos(lat2) * sin(lon2) AS y,
        a * sin(lat1) + b * sin(lat2) AS z
    FROM (SELECT *, unnest(range(n + 2))::INT AS step FROM trips)
)
SELECT order_id, step, departure + to_seconds(step) AS ts, degrees(atan2(z, sqrt(x * x + y * y))) AS lat,
    degrees(atan2(y, x)) AS lon, CASE WHEN step = n + 1 THEN 'DELIVERED' WHEN step > 0 THEN 'IN_TRANSIT' END AS status
FROM vectors
