WITH favourites AS (
    SELECT user_id, product_id
    FROM entries SEMI JOIN distinct_orders USING (seq)
    WHERE product_id IS NOT NULL
    GROUP BY user_id, product_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY coalesce(sum(quantity), 0) DESC, product_id) = 1
)
SELECT user_id, user_id IN (SELECT user_id FROM shop_users) AS has_account, count(*) AS order_count,
    coalesce(sum(price), 0) AS revenue, revenue / order_count AS avg_order_value,
    min(ts) AS first_ts, max(ts) AS last_ts, min(product_id) AS favourite_product_id
FROM distinct_orders LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
