WITH corners(place, x, y) AS (VALUES
    (1, 77.6110752789269e0, 12.967434625129457e0), (2, 77.61949358844464e0, 12.972227849153782e0),
    (3, 77.62067778131079e0, 12.966846580403327e0), (4, 77.61861133323839e0, 12.96537193573893e0),
    (5, 77.61507457042217e0, 12.965872682158846e0), (6, 77.6110752789269e0, 12.967434625129457e0)
)
-- The area is convex and runs clockwise, so a point is inside if it is to the right of every edge.
SELECT order_id, ts, lat AS delivery_lat, lon AS delivery_lon
FROM current_positions, corners a JOIN corners b ON b.place = a.place + 1
WHERE status = 'IN_TRANSIT'
GROUP BY order_id, ts, lat, lon
HAVING bool_and((b.x - a.x) * (lat - a.y) < (b.y - a.y) * (lon - a.x))
ORDER BY ts, order_id
