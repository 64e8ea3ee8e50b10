SELECT *, quantity / order_count AS quantity_per_order
FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product.name NULLS LAST, product.image NULLS LAST)::INT AS rank_no,
        product.name, product.image, count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM order_lines, clock
    WHERE ts > now - INTERVAL 1 MINUTE
    GROUP BY product.name, product.image
)
WHERE rank_no <= 5
