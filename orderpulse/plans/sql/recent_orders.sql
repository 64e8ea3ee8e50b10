SELECT * EXCLUDE (ts_minute, ts_hour, now) FROM {ingest_orders}, clock WHERE ts > now - INTERVAL 2 MINUTE
