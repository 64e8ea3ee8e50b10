SELECT order_id, seq, ts, lat AS delivery_lat, lon AS delivery_lon, struct_pack(lon, lat) AS location, status
FROM current_positions
