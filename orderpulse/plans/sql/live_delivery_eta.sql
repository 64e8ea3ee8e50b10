SELECT order_id, p.ts, (epoch_us(now) - epoch_us(p.ts)) / 1e6 AS silent_seconds,
    2 * 6371008.8 * asin(sqrt(pow(sin(radians(o.lat - p.lat) / 2), 2)
        + cos(radians(o.lat)) * cos(radians(p.lat)) * pow(sin(radians(o.lon - p.lon) / 2), 2))) AS remaining_m,
    p.ts + to_seconds(ceil(remaining_m * 3.6 / 150)) AS expected_at
FROM clock, current_positions p LEFT JOIN first_sent_orders o USING (order_id)
WHERE p.status = 'IN_TRANSIT'
