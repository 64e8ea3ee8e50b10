SELECT order_id, IF(s.status = 'DELIVERED', 'statuses', 'pings') AS delivered_by,
    s.status AS order_status, s.ts AS status_ts, p.status AS ping_status, p.ts AS ping_ts
FROM (SELECT DISTINCT ON (order_id) * FROM typed_statuses WHERE ts IS NOT NULL ORDER BY ts DESC, seq DESC) s
FULL JOIN (SELECT DISTINCT ON (order_id) * FROM typed_pings WHERE ts IS NOT NULL ORDER BY ts DESC, seq DESC) p
    USING (order_id)
WHERE (s.status IS DISTINCT FROM 'DELIVERED') != (p.status IS DISTINCT FROM 'DELIVERED')
