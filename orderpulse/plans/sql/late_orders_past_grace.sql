SELECT seq, order_id, ts, stream_time, count(*)::INT AS windows_missed, price
FROM (SELECT *, max(ts) OVER (ORDER BY seq) AS stream_time FROM timed_orders), range(60) AS r(back)
WHERE stream_time >= date_trunc('second', ts) - to_seconds(back) + INTERVAL 120 SECOND
GROUP BY ALL
