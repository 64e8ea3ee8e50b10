SELECT source, topic, row_number() OVER (PARTITION BY source, topic ORDER BY seq) - 1 AS record_no,
    seq, msg_key, msg_value
FROM (
    SELECT 'events' AS source, topic, seq, msg_key, msg_value FROM topic_messages
    UNION SELECT 'catalog', 'products', seq, msg_key, msg_value FROM catalog_messages
)
QUALIFY record_no IN (0, 80)
