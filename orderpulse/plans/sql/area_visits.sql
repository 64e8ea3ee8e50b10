SELECT area_id, order_id, min(ts) AS entered_at, max(ts) AS last_inside_at, arg_max_null(next_ts, ts) AS left_at,
    count(*) AS ping_count
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY area_id, order_id ORDER BY ts) AS run
    FROM tracks JOIN contained_points USING (lat, lon)
)
GROUP BY area_id, order_id, run
