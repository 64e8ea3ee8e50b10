SELECT user_id, row_after.*, seq AS last_seq
FROM user_changes
QUALIFY seq = max(seq) OVER (PARTITION BY user_id) AND row_after IS NOT NULL
UNION ALL
SELECT *, NULL FROM shop_users ANTI JOIN user_changes USING (user_id)
