SELECT 'users' AS source, user_id AS record_id, lat, lon, NULL::DOUBLE AS price FROM shop_users
UNION ALL
SELECT 'products', product_id, NULL, NULL, price FROM products
