SELECT product_id, seq, row_after.name, row_after.description, row_after.category, row_after.price, row_after.image
FROM product_changes
QUALIFY seq = max(seq) OVER (PARTITION BY product_id) AND row_after IS NOT NULL
