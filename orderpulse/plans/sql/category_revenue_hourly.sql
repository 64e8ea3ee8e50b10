SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY hour_start), 0) AS revenue_share
FROM (
    SELECT date_trunc('hour', o.ts) AS hour_start, product.category, count(DISTINCT o.order_id) AS order_count,
        coalesce(sum(e.quantity), 0)::BIGINT AS quantity, coalesce(sum(e.quantity * item_price), 0) AS revenue
    FROM distinct_orders o JOIN entries_as_of e USING (seq)
    WHERE o.items[item_no] IS NOT NULL
    GROUP BY ALL
)
