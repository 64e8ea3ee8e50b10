SELECT seq, item_no, order_id, product_id, quantity,
    CASE WHEN product_id IS NULL THEN 'no_product_id'
         WHEN product_id NOT IN (SELECT product_id FROM product_changes) THEN 'unknown_product'
         WHEN change_seq IS NULL THEN 'not_yet_known'
         ELSE 'deleted' END AS reason
FROM entries_on_arrival
WHERE product IS NULL
