SELECT date_trunc('minute', ts) AS minute_start,
    row_number() OVER (PARTITION BY minute_start ORDER BY count(*) DESC, product.category NULLS LAST)::INT AS rank_no,
    product.category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM order_lines
WHERE ts IS NOT NULL
GROUP BY minute_start, product.category
QUALIFY rank_no <= 5
