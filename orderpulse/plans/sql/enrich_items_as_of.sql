SELECT seq, item_no, order_id, ts, product_id, quantity, version_from,
    product.name, product.category, product.price AS product_price
FROM entries_as_of
WHERE product IS NOT NULL
