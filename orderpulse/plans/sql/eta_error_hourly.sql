WITH trips AS (
    SELECT departure, metres * 3.6 / 150 AS estimate, (epoch_us(arrival) - epoch_us(departure)) / 1e6 AS actual
    FROM first_sent_orders
    JOIN kitchen_distances USING (lat, lon)
    JOIN (
        SELECT order_id, min(ts) FILTER (status = 'OUT_FOR_DELIVERY') AS departure,
            min(ts) FILTER (status = 'DELIVERED') AS arrival
        FROM typed_statuses GROUP BY ALL
    ) USING (order_id)
    WHERE arrival >= departure
)
SELECT date_trunc('hour', departure) AS hour_start, count(*) AS delivery_count,
    avg(estimate) AS avg_estimate_seconds, avg(actual) AS avg_actual_seconds,
    list_sort(list(actual - estimate))[count(*) * 50 // 100 + 1] AS p50_error_seconds,
    list_sort(list(actual - estimate))[count(*) * 90 // 100 + 1] AS p90_error_seconds
FROM trips
GROUP BY hour_start
