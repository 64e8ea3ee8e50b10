SELECT order_id, count(*) AS ping_count, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (kmh > 150) AS jump_count, coalesce(sum(metres) FILTER (kmh <= 150), 0) AS path_m,
    path_m / sum(seconds) FILTER (kmh <= 150) * 3.6 AS avg_kmh, max(seconds) AS max_gap_seconds
FROM (SELECT *, metres / seconds * 3.6 AS kmh FROM legs)
GROUP BY order_id
