SELECT order_id, min(from_ts) AS started_at, max(ts) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS stop_seconds, count(*) + 1 AS ping_count,
    arg_min(from_lat, ts) AS lat, arg_min(from_lon, ts) AS lon
FROM (SELECT *, place - row_number() OVER (PARTITION BY order_id ORDER BY ts) AS run FROM legs WHERE metres < seconds)
GROUP BY order_id, run
HAVING stop_seconds >= 60
