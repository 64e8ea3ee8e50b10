-- Definitions that the statements build on. All times are UTC, as timestamps without a zone.
WITH
clock AS (SELECT TIMESTAMP '2025-03-15 14:30:00' AS now),

-- Raw event messages, each once, with the fields that are strings where they have to be.
message_fields AS (
    SELECT *,
        CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN body ->> '$.id' END AS order_id,
        CASE WHEN topic = 'orders' THEN body ->> '$.createdAt' ELSE body ->> '$.updatedAt' END AS time_text,
        CASE WHEN json_type(body, '$.status') = 'VARCHAR' THEN body ->> '$.status' END AS status,
        body ->> '$.deliveryLat' AS lat_text,
        body ->> '$.deliveryLon' AS lon_text
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN msg_value END AS body
        FROM (SELECT DISTINCT * FROM topic_messages)
    )
),

-- The readable time and coordinates of every event, by the log that it is in and its position there.
readable AS NOT MATERIALIZED (
    SELECT log, seq,
        CASE WHEN regexp_full_match(time_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
            THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ))) END AS ts,
        CASE WHEN regexp_full_match(lat_text, '-?\d+(\.\d+)?') AND abs(try_cast(lat_text AS DOUBLE)) <= 90
            THEN try_cast(lat_text AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(lon_text, '-?\d+(\.\d+)?') AND abs(try_cast(lon_text AS DOUBLE)) <= 180
            THEN try_cast(lon_text AS DOUBLE) END AS lon,
        make_timestamp(epoch_us(arrived_at)) AS arrived
    FROM (
        SELECT 'order_events', seq, created_at, delivery_lat, delivery_lon, arrived_at FROM order_events
        UNION ALL SELECT 'status_events', seq, updated_at, NULL, NULL, arrived_at FROM status_events
        UNION ALL SELECT 'delivery_pings', seq, updated_at, delivery_lat, delivery_lon, arrived_at FROM delivery_pings
        UNION ALL SELECT 'topic ' || topic, seq, time_text, lat_text, lon_text, arrived_at FROM message_fields
    ) AS texts(log, seq, time_text, lat_text, lon_text, arrived_at)
),
typed_orders AS (SELECT * FROM order_events JOIN readable USING (seq) WHERE log = 'order_events'),
typed_statuses AS (SELECT * FROM status_events JOIN readable USING (seq) WHERE log = 'status_events'),
typed_pings AS (SELECT * FROM delivery_pings JOIN readable USING (seq) WHERE log = 'delivery_pings'),
judged_messages AS (
    SELECT m.*, r.ts, r.lat, r.lon, r.arrived,
        CASE WHEN topic NOT IN ('orders', 'statuses', 'pings') THEN 'unknown_topic'
             WHEN msg_value IS NULL THEN 'no_value'
             WHEN body IS NULL THEN 'bad_json'
             WHEN order_id IS NULL THEN 'no_id'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN topic = 'pings' AND lat + lon IS NULL THEN 'bad_position' END AS reason
    FROM message_fields m JOIN readable r ON r.seq = m.seq AND r.log = 'topic ' || m.topic
),
accepted_catalog_messages AS (
    SELECT seq, arrived_at, product_id, CASE WHEN json_type(row_after) = 'OBJECT' THEN row_after END AS row_after
    FROM (
        SELECT *, try_cast(msg_key AS JSON) AS k, try_cast(msg_value AS JSON) AS v,
            IF(json_exists(k, '$.payload'), k ->> '$.payload.id', k ->> '$.id') AS product_id,
            json_extract(v, IF(json_exists(v, '$.payload'), '$.payload.after', '$.after')) AS row_after
        FROM catalog_messages
    )
    WHERE product_id IS NOT NULL AND (msg_value IS NULL OR json_type(v) = 'OBJECT')
),

-- Orders: those with a time, each as first sent with a time, and each as first sent at all.
timed_orders AS (SELECT * FROM typed_orders WHERE ts IS NOT NULL),
distinct_orders AS (SELECT * FROM timed_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
first_sent_orders AS (SELECT * FROM typed_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
entries AS (
    SELECT * EXCLUDE (entry), entry.product_id, entry.quantity, entry.price AS item_price
    FROM (
        SELECT seq, order_id, user_id, created_at, ts, arrived_at,
            generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS entry
        FROM typed_orders
    )
),

-- Entries with the catalog change that had arrived last, and with the one in force at the order's time.
entries_on_arrival AS (
    SELECT e.*, c.seq AS change_seq, c.row_after AS product
    FROM entries e LEFT JOIN product_changes c ON c.product_id = e.product_id AND c.arrived_at <= e.arrived_at
    QUALIFY row_number() OVER (PARTITION BY e.seq, e.item_no ORDER BY c.seq DESC) = 1
),
order_lines AS (SELECT * FROM entries_on_arrival WHERE product IS NOT NULL),
entries_as_of AS (
    SELECT e.*, make_timestamp(c.ts_ms * 1000) AS version_from, c.row_after AS product
    FROM entries e LEFT JOIN product_changes c ON c.product_id = e.product_id AND c.ts_ms * 1000 <= epoch_us(e.ts)
    QUALIFY row_number() OVER (PARTITION BY e.seq, e.item_no ORDER BY c.ts_ms DESC, c.seq DESC) = 1
),

-- Orders paired with their statuses; version 1 of an order is its current pair.
punctual_orders AS (SELECT * FROM typed_orders WHERE arrived <= ts + INTERVAL 4 HOUR),
punctual_statuses AS (SELECT * FROM typed_statuses WHERE arrived <= ts + INTERVAL 4 HOUR),
pairs AS (
    SELECT o.seq AS order_seq, s.seq AS status_seq, order_id, o.user_id, o.price, o.items, s.status, s.ts,
        row_number() OVER (PARTITION BY order_id ORDER BY s.ts DESC, s.seq DESC, o.seq DESC) AS version_no
    FROM punctual_orders o JOIN punctual_statuses s USING (order_id)
    WHERE s.ts BETWEEN o.ts - INTERVAL 2 HOUR AND o.ts + INTERVAL 2 HOUR
),
current_pairs AS (
    SELECT *, (epoch_us(now) - epoch_us(ts)) / 1e6 AS waited FROM pairs, clock WHERE version_no = 1
),

-- Courier positions, tracks, and the legs between neighbouring points of a track.
positions AS (SELECT * FROM typed_pings WHERE ts IS NOT NULL AND lat + lon IS NOT NULL),
current_positions AS (
    SELECT * FROM positions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) = 1
),
tracks AS (
    SELECT order_id, seq, ts, lat, lon, row_number() OVER track AS place, lead(ts) OVER track AS next_ts,
        lag(ts) OVER track AS from_ts, lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon
    FROM (SELECT * FROM positions QUALIFY row_number() OVER (PARTITION BY order_id, ts ORDER BY seq DESC) = 1)
    WINDOW track AS (PARTITION BY order_id ORDER BY ts)
),
legs AS (
    SELECT *, (epoch_us(ts) - epoch_us(from_ts)) / 1e6 AS seconds,
        2 * 6371008.8 * asin(sqrt(pow(sin(radians(lat - from_lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(from_lat)) * pow(sin(radians(lon - from_lon) / 2), 2))) AS metres
    FROM tracks
),

-- Great-circle metres from the kitchen to every home and delivery address.
kitchen AS (SELECT 12.978268132410502e0 AS lat, 77.59408889388118e0 AS lon),
kitchen_distances AS (
    SELECT p.lat, p.lon,
        2 * 6371008.8 * asin(sqrt(pow(sin(radians(p.lat - k.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(k.lat)) * pow(sin(radians(p.lon - k.lon) / 2), 2))) AS metres
    FROM (SELECT lat, lon FROM typed_orders UNION SELECT lat::DOUBLE, lon::DOUBLE FROM shop_users) p, kitchen k
    WHERE abs(p.lat) <= 90 AND p.lon IS NOT NULL
),

-- Valid areas, and which points they contain, decided in exact decimal arithmetic.
valid_areas AS (
    SELECT area_id, area_name,
        [[regexp_extract_all(corner, '-?[\d.]+')::DECIMAL(19,14)[] FOR corner IN string_split(ring, ',')]
            FOR ring IN regexp_extract_all(wkt, '\(([^()]*)\)', 1)] AS rings
    FROM (
        SELECT * REPLACE (CASE WHEN regexp_full_match(
            regexp_replace(regexp_replace(wkt, '-?\d+(\.\d+)?\s+-?\d+(\.\d+)?', '0', 'g'), '\s*([(),])\s*', '\1', 'g'),
            '\s*POLYGON\(\(0(,0){3,}\)(,\(0(,0){3,}\))*\)') THEN wkt END AS wkt)
        FROM delivery_areas
    )
    WHERE list_bool_and([ring[1] = ring[-1] FOR ring IN rings])
),
area_edges AS (
    SELECT area_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (
        SELECT area_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT area_id, unnest(rings) AS ring FROM valid_areas)
    )
),
contained_points AS (
    SELECT area_id, lat, lon
    FROM (
        SELECT *, sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) AS side
        FROM (
            SELECT DISTINCT lat, lon,
                try_cast(delivery_lon AS DECIMAL(19,14)) AS x, try_cast(delivery_lat AS DECIMAL(19,14)) AS y
            FROM (SELECT * FROM typed_orders UNION ALL BY NAME SELECT * FROM typed_pings)
            WHERE lat + lon IS NOT NULL
        )
        JOIN area_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
    GROUP BY ALL
    HAVING count_if((y1 <= y) != (y2 <= y) AND side = sign(y2 - y1)) % 2 = 1
        AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
),

-- The fields of the CSV lines whose quoting is in order.
csv_lines AS (
    SELECT file_name, line_no, file_kind,
        [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM import_lines
    WHERE line_no != 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
