SELECT date_trunc('hour', ts) AS hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY count(*) DESC, product.name NULLS LAST, product.image NULLS LAST
    )::INT AS rank_no,
    product.name, product.image, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM order_lines
WHERE ts IS NOT NULL
GROUP BY hour_start, product.name, product.image
QUALIFY rank_no <= 5
