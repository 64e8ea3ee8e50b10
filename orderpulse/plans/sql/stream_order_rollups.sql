SELECT granularity, date_trunc(granularity, ts) AS bucket_start, count(*) AS order_count,
    coalesce(sum(price), 0) AS revenue, revenue / order_count AS avg_order_value,
    coalesce(sum(total_quantity), 0)::BIGINT AS total_quantity
FROM {ingest_orders}, unnest(['minute', 'hour']) AS g(granularity)
GROUP BY granularity, bucket_start
