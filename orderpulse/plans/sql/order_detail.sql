SELECT o.order_id, o.user_id, o.lat AS delivery_lat, o.lon AS delivery_lon,
    coalesce((
        SELECT list(struct_pack(name := product.name, price := product.price, image := product.image, quantity)
            ORDER BY item_no)
        FROM order_lines l WHERE l.seq = o.seq), []) AS products,
    coalesce((
        SELECT list(struct_pack(time_text := strftime(s.ts, '%Y-%m-%d %H:%M:%S'), status := s.status)
            ORDER BY s.ts DESC, status_seq DESC)
        FROM pairs s WHERE s.order_seq = o.seq), []) AS statuses,
    strftime(p.ts, '%Y-%m-%d %H:%M:%S') AS courier_time, p.lat AS courier_lat, p.lon AS courier_lon
FROM distinct_orders o LEFT JOIN current_positions p USING (order_id)
