SELECT seq, order_id, price, total::DOUBLE AS items_total,
    (price::VARCHAR::DECIMAL(30,2) - total)::DOUBLE AS difference,
    CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference = 0 THEN 'ok' ELSE 'mismatch' END AS verdict
FROM (
    SELECT *, [e.quantity * e.price::VARCHAR::DECIMAL(27,12) FOR e IN items] AS amounts,
        CASE WHEN list_count(amounts) = len(amounts) THEN round(coalesce(list_sum(amounts), 0), 2) END AS total
    FROM order_events
)
