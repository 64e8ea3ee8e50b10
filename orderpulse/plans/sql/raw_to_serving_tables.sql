WITH good AS (SELECT *, arrived <= ts + INTERVAL 4 HOUR AS punctual FROM judged_messages WHERE reason IS NULL),
stored(table_name, order_id, ts) AS (
    SELECT 'orders', order_id, ts FROM good WHERE topic = 'orders'
    UNION ALL
    SELECT 'order_items_enriched', order_id, ts
    FROM (SELECT *, unnest(body ->> '$.items[*].productId') AS product_id FROM good WHERE topic = 'orders') e
    WHERE (
        SELECT arg_max(c.row_after IS NOT NULL, c.seq) FROM accepted_catalog_messages c
        WHERE c.product_id = e.product_id AND c.arrived_at <= e.arrived_at
    )
    UNION ALL
    SELECT 'orders_enriched', order_id, max(s.ts)
    FROM good o JOIN good s USING (order_id)
    WHERE o.topic = 'orders' AND s.topic = 'statuses' AND o.punctual AND s.punctual
        AND s.ts BETWEEN o.ts - INTERVAL 2 HOUR AND o.ts + INTERVAL 2 HOUR
    GROUP BY order_id
    UNION ALL
    SELECT 'delivery_statuses', order_id, max(ts) FROM good WHERE topic = 'pings' GROUP BY order_id
)
SELECT table_name, count(ts) AS row_count, count(DISTINCT order_id) AS order_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM unnest(['orders', 'order_items_enriched', 'orders_enriched', 'delivery_statuses']) AS t(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
