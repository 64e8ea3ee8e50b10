SELECT product_id, seq, row_after ->> '$.name' AS name, row_after ->> '$.description' AS description,
    row_after ->> '$.category' AS category, try_cast(json_extract(row_after, '$.price')::VARCHAR AS DOUBLE) AS price,
    row_after ->> '$.image' AS image
FROM accepted_catalog_messages
QUALIFY seq = max(seq) OVER (PARTITION BY product_id) AND row_after IS NOT NULL
