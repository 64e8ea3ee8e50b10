SELECT product_id, make_timestamp(ts_ms * 1000) AS valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY ts_ms) AS valid_to,
    row_after.name, row_after.category, row_after.price, row_after.image
FROM (
    SELECT * FROM product_changes WHERE ts_ms IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY product_id, ts_ms)
)
QUALIFY row_after IS NOT NULL
