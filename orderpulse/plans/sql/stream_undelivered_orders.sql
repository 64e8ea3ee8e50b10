SELECT seq, order_id, ts, user_id, price
FROM punctual_orders o, clock
WHERE ts < now - INTERVAL 6 HOUR AND NOT EXISTS (
    SELECT 1 FROM punctual_statuses s
    WHERE s.order_id = o.order_id AND s.status = 'DELIVERED'
        AND s.ts BETWEEN o.ts - INTERVAL 2 HOUR AND o.ts + INTERVAL 2 HOUR
)
