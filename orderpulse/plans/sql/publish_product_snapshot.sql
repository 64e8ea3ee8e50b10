SELECT product_id::VARCHAR AS msg_key,
    json_object('id', msg_key, 'name', name, 'description', description, 'category', category,
        'price', price::DOUBLE, 'image', image)::VARCHAR AS msg_value,
    name, description, category, price::DOUBLE AS price, image
FROM products
