SELECT key_space, key_value, count(*) AS approx_count, sum(count(*)) OVER (PARTITION BY key_space)::BIGINT AS total_count
FROM (
    SELECT 'ping_order' AS key_space, order_id AS key_value FROM delivery_pings
    UNION ALL SELECT 'order_user', user_id::VARCHAR FROM order_events
    UNION ALL SELECT 'item_product', product_id FROM entries
)
WHERE key_value IS NOT NULL
GROUP BY key_space, key_value
QUALIFY approx_count * 100 >= total_count
