SELECT product_id, name, category, count(item_no) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(e.quantity), 0)::BIGINT AS quantity, coalesce(sum(e.quantity * item_price), 0) AS revenue
FROM {product_table_from_changes} LEFT JOIN entries e USING (product_id)
GROUP BY ALL
