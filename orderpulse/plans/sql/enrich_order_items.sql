SELECT seq, item_no, order_id, created_at, product_id, quantity, item_price,
    product.name, product.description, product.category, product.image, product.price AS product_price
FROM order_lines
