SELECT area_id, order_id, area_name, ts, lat AS delivery_lat, lon AS delivery_lon
FROM current_positions JOIN contained_points USING (lat, lon) JOIN valid_areas USING (area_id)
WHERE status = 'IN_TRANSIT'
