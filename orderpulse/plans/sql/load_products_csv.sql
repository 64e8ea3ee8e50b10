SELECT row_number() OVER (ORDER BY file_name, line_no) AS product_id, file_name, line_no,
    fields[1] AS name, fields[2] AS description, try_cast(fields[3] AS DOUBLE) AS price,
    fields[4] AS category, fields[5] AS image
FROM csv_lines
WHERE file_kind = 'products' AND len(fields) = 5 AND regexp_full_match(fields[3], '(-?\d+(\.\d+)?)?')
