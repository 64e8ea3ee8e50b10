SELECT seq, order_id, ts, status, arrived AS arrived_at
FROM judged_messages
WHERE topic = 'statuses' AND reason IS NULL
