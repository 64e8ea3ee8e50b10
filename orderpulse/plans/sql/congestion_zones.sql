WITH RECURSIVE cells AS (
    SELECT floor(lat * 1024)::INT AS cell_y, floor(lon * 1024)::INT AS cell_x, count(DISTINCT order_id) AS order_count
    FROM legs WHERE metres < seconds GROUP BY ALL HAVING order_count >= 2
),
reachable AS (
    SELECT *, [cell_y, cell_x] AS origin FROM cells
    UNION
    SELECT c.*, r.origin
    FROM reachable r, range(-1, 2) AS y(dy), range(-1, 2) AS x(dx), cells c
    WHERE c.cell_y = r.cell_y + dy AND c.cell_x = r.cell_x + dx
)
SELECT cell_y, cell_x, order_count, min(origin)[1] AS zone_y, min(origin)[2] AS zone_x,
    count(*) OVER (PARTITION BY min(origin)) AS zone_cells
FROM reachable
GROUP BY cell_y, cell_x, order_count
