SELECT seq, coalesce(item_no, 0) AS item_no, o.order_id, o.user_id, o.ts, product_id, quantity, item_price
FROM typed_orders o LEFT JOIN entries USING (seq)
