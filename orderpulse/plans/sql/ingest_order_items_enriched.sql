SELECT seq, item_no, order_id, ts, product_id, product.name AS product_name, product.category AS product_category,
    product.image AS product_image, product.price AS product_price, quantity AS order_item_quantity
FROM order_lines
WHERE ts IS NOT NULL
