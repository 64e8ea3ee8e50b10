SELECT area_id, area_name, count(order_id) AS order_count, count(DISTINCT user_id) AS user_count,
    coalesce(sum(price), 0) AS revenue
FROM valid_areas LEFT JOIN (SELECT * FROM distinct_orders JOIN contained_points USING (lat, lon)) USING (area_id)
GROUP BY ALL
