SELECT order_id, item_no, ts, product_id, quantity, item_price AS charged_price, product.price AS catalog_price,
    quantity * (charged_price - catalog_price) AS overcharge
FROM entries_as_of SEMI JOIN distinct_orders USING (seq)
WHERE abs(charged_price - catalog_price) > 0.005
