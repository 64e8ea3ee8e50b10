SELECT source, seq, order_id, ts,
    CASE WHEN ts IS NULL THEN 'bad_time'
         WHEN arrived > ts + INTERVAL 4 HOUR THEN 'too_late'
         WHEN has_partner THEN 'outside_window'
         ELSE 'no_partner' END AS reason
FROM (
    SELECT 'orders' AS source, seq, order_id, ts, arrived,
        order_id IN (SELECT order_id FROM punctual_statuses) AS has_partner
    FROM typed_orders WHERE seq NOT IN (SELECT order_seq FROM pairs)
    UNION ALL
    SELECT 'statuses', seq, order_id, ts, arrived, order_id IN (SELECT order_id FROM punctual_orders)
    FROM typed_statuses WHERE seq NOT IN (SELECT status_seq FROM pairs)
)
