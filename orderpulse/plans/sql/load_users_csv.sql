SELECT row_number() OVER (ORDER BY file_name, line_no) AS user_id, file_name, line_no,
    fields[1] AS first_name, fields[2] AS last_name, fields[3] AS email, fields[4] AS residence,
    try_cast(fields[5] AS DECIMAL(10,8)) AS lat, try_cast(fields[6] AS DECIMAL(10,8)) AS lon
FROM csv_lines
WHERE file_kind = 'users' AND len(fields) = 6
    AND (fields[5] = '' OR regexp_full_match(fields[5], '-?\d+(\.\d+)?') AND lat IS NOT NULL)
    AND (fields[6] = '' OR regexp_full_match(fields[6], '-?\d+(\.\d+)?') AND lon IS NOT NULL)
