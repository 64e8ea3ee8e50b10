SELECT order_id, count(*) AS times_sent, min(seq) AS first_seq, max(seq) AS last_seq,
    arg_min_null(price, seq) AS first_price, arg_max_null(price, seq) AS last_price,
    concat_ws(',',
        CASE WHEN count(DISTINCT [ts]) > 1 THEN 'ts' END,
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
        CASE WHEN count(DISTINCT [items]) > 1 THEN 'items' END,
        CASE WHEN count(DISTINCT [lat]) > 1 THEN 'delivery_lat' END,
        CASE WHEN count(DISTINCT [lon]) > 1 THEN 'delivery_lon' END) AS differing_fields
FROM typed_orders
GROUP BY order_id
HAVING differing_fields != ''
