SELECT order_id, price, ts, waited AS seconds_in_status
FROM current_pairs
WHERE status = 'BEING_COOKED' AND waited > 60
ORDER BY ts, order_id
