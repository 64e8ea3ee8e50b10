SELECT date_trunc('hour', o.ts) AS hour_start, count(DISTINCT o.order_id) AS order_count,
    count(DISTINCT o.order_id) FILTER (status = 'PLACED_ORDER') AS placed,
    count(DISTINCT o.order_id) FILTER (status = 'ORDER_CONFIRMED') AS confirmed,
    count(DISTINCT o.order_id) FILTER (status = 'BEING_PREPARED') AS prepared,
    count(DISTINCT o.order_id) FILTER (status = 'BEING_COOKED') AS cooked,
    count(DISTINCT o.order_id) FILTER (status = 'OUT_FOR_DELIVERY') AS dispatched,
    count(DISTINCT o.order_id) FILTER (status = 'DELIVERED') AS delivered,
    delivered / order_count AS delivered_share
FROM distinct_orders o
LEFT JOIN typed_statuses s
    ON s.order_id = o.order_id AND s.ts BETWEEN o.ts - INTERVAL 2 HOUR AND o.ts + INTERVAL 2 HOUR
GROUP BY hour_start
