SELECT area_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS ping_count,
    count(DISTINCT order_id) AS delivery_count
FROM positions JOIN contained_points USING (lat, lon)
WHERE status = 'IN_TRANSIT'
GROUP BY ALL
