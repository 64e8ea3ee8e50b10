SELECT user_id, seq, op, previous_seq,
    CASE WHEN row_before IS NOT DISTINCT FROM known THEN 'ok'
         WHEN row_after IS NOT DISTINCT FROM known THEN 'repeat'
         WHEN known IS NULL THEN 'missed_insert'
         WHEN row_before IS NULL THEN 'missed_delete'
         ELSE 'missed_update' END AS verdict
FROM (
    SELECT *, lag(seq) OVER account AS previous_seq, lag(row_after) OVER account AS known
    FROM (
        SELECT * FROM user_changes
        UNION ALL BY NAME
        SELECT user_id,
            struct_pack(first_name, last_name, email, residence, lat, lon, created_at, updated_at) AS row_after
        FROM shop_users
    )
    WINDOW account AS (PARTITION BY user_id ORDER BY seq NULLS FIRST)
)
WHERE op IS NOT NULL
