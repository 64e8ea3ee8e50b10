WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT seq, product_id FROM entries SEMI JOIN first_sent_orders USING (seq))
    WHERE product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
    count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT seq) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.seq = b.seq AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.n, b.n
HAVING count(*) >= 2
