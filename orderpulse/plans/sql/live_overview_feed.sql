WITH orders AS (
    SELECT *, max(ts) OVER so_far AS stream_time, max(arrived) OVER so_far AS seen
    FROM timed_orders WINDOW so_far AS (ORDER BY seq)
),
days AS (
    SELECT DISTINCT time_bucket(INTERVAL 1 DAY, seen + to_microseconds(1999999)) + to_days(later) AS day
    FROM orders, range(2) AS r(later)
),
ticks AS (
    SELECT as_of FROM (SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 2 SECOND)) AS as_of FROM days)
    WHERE as_of >= (SELECT min(seen) FROM orders) AND as_of < (SELECT max(seen) FROM orders)
),
counted AS (
    SELECT price, ago, date_trunc('second', ts) - to_seconds(back) AS start, start + to_minutes(ago) AS as_of
    FROM orders, range(60) AS r(back), range(1, 3) AS p(ago)
    WHERE stream_time < start + INTERVAL 2 MINUTE AND seen <= as_of
)
SELECT as_of,
    count(*) FILTER (ago = 1) AS current_orders, coalesce(sum(price) FILTER (ago = 1), 0) AS current_revenue,
    count(*) FILTER (ago = 2) AS previous_orders, coalesce(sum(price) FILTER (ago = 2), 0) AS previous_revenue
FROM ticks LEFT JOIN counted USING (as_of)
GROUP BY as_of
