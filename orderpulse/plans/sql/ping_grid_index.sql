SELECT date_trunc('hour', ts) AS hour_start, floor(lat * 256)::INT AS cell_y, floor(lon * 256)::INT AS cell_x,
    count(*) AS ping_count, count(DISTINCT order_id) AS order_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM positions
GROUP BY ALL
