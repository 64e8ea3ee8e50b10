"""Test the spatial operators against brute-force reference implementations."""

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from orderpulse.analytics.tracks import simplify_tracks
from orderpulse.operators import simplify
from orderpulse.operators.hexagons import with_hexagon
from orderpulse.operators.kmeans import cluster_positions
from orderpulse.operators.spatial import AreaIndex
from orderpulse.operators.zones import find_connected_zones
from orderpulse.plans.delivery import (
    dispatch_hub_placement,
    ping_hexagon_index,
    simplify_delivery_tracks,
)
from tests.comparison import run_query_with_shared_definitions, run_reference_query
from tests.support import collect_sorted_rows

POSITION_SCHEMA = "lat double, lon double"


def is_inside(ring, x, y):
    crossings = 0
    for (x1, y1), (x2, y2) in itertools.pairwise(ring):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return False
        crossings += (y1 > y) != (y2 > y) and x < x1 + Fraction(
            (y - y1) * (x2 - x1), y2 - y1
        )
    return crossings % 2 == 1


def test_grid_join_matches_brute_force_point_in_polygon(any_session):
    # Use integer hundredths of a degree so the reference is exact and many points fall on polygon boundaries.
    rng = random.Random(2)
    extents = [3, 10, 50, 400, 8000] * 4
    rings = [
        [(rng.randint(-r, r), rng.randint(-r, r)) for _ in range(rng.randint(3, 9))]
        for r in extents
    ]
    rings = [[*ring, ring[0]] for ring in rings]
    points = [(rng.randint(-r, r), rng.randint(-r, r)) for r in extents * 40] + [
        ring[1] for ring in rings
    ]
    expected = [
        (i, area_id)
        for i, point in enumerate(points)
        for area_id, ring in enumerate(rings)
        if is_inside(ring, *point)
    ]

    wkt_polygons = [
        f"POLYGON(({', '.join(f'{x / 100} {y / 100}' for x, y in ring)}))"
        for ring in rings
    ]
    index = AreaIndex(
        any_session.createDataFrame(enumerate(wkt_polygons), "area_id int, wkt string")
    )
    rows = [(y / 100, x / 100, i) for i, (x, y) in enumerate(points)]
    points_df = any_session.createDataFrame(rows, f"{POSITION_SCHEMA}, id int")
    assert collect_sorted_rows(
        index.join(points_df, "lat", "lon", ["id"]).select("id", "area_id")
    ) == sorted(expected, key=repr)


def test_connected_zones_match_flood_fill_across_all_tile_levels(any_session):
    rng = random.Random(4)
    cells = {(rng.randint(-15, 15), rng.randint(-15, 15)) for _ in range(330)}
    cells |= {(60_000 + i, 70_000 - i) for i in range(6000)} | {
        (-50, -184_320),
        (-50, 184_319),
    }
    expected, unvisited = [], set(cells)
    while unvisited:
        zone = [unvisited.pop()]
        for y, x in zone:
            neighbours = unvisited & set(
                itertools.product(range(y - 1, y + 2), range(x - 1, x + 2))
            )
            unvisited -= neighbours
            zone += neighbours
        min_cell = min(zone)
        expected += [(*cell, *min_cell, len(zone)) for cell in zone]
    zones_df = find_connected_zones(
        any_session.createDataFrame(sorted(cells), "cell_y int, cell_x int")
    )
    assert collect_sorted_rows(zones_df) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("resolution", "point", "centre"),
    [
        # Cell centres from the H3 documentation.
        (5, (37.3615593, -122.0553238), (37.345793, -121.976376)),
        (9, (37.7752702151959, -122.418307270836), (37.776702, -122.418459)),
    ],
)
def test_hexagon_centres_match_h3(spark, resolution, point, centre):
    cell = with_hexagon(
        spark.createDataFrame([point], POSITION_SCHEMA), "lat", "lon", resolution
    ).first()
    assert (cell.hex_lat, cell.hex_lon) == centre


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_hexagons_tile_globe_without_duplicates_at_face_edges(spark, resolution):
    uniform_point_exprs = (
        "degrees(asin(id / 1e5D - 1)) AS lat",
        "pmod(id * 137.507764D, 360) - 180 AS lon",
    )
    points_df = spark.range(200_000).selectExpr(*uniform_point_exprs)
    points_per_cell = (
        with_hexagon(points_df, "lat", "lon", resolution)
        .groupBy("hex_id")
        .count()
        .toPandas()["count"]
    )
    assert len(points_per_cell) == 2 + 120 * 7**resolution
    assert points_per_cell.max() < 3.5 * points_per_cell.min()


def distance_to_segment(points, start, end):
    direction = end - start
    projection = np.clip(
        (points - start) @ direction / (direction @ direction or 1), 0, 1
    )
    return np.linalg.norm(points - start - projection[:, None] * direction, axis=1)


def douglas_peucker_count(line, tolerance):
    vertex_count, segments = min(len(line), 2), [line]
    while segments:
        segment = segments.pop()
        distances = distance_to_segment(segment, segment[0], segment[-1])
        if distances.max() > tolerance:
            vertex_count += 1
            segments += [
                segment[: distances.argmax() + 1],
                segment[distances.argmax() :],
            ]
    return vertex_count


def assert_shape_preserved(line, retained_indices, tolerance):
    assert (retained_indices[0], retained_indices[-1]) == (0, len(line) - 1)
    for start, end in itertools.pairwise(retained_indices):
        assert (
            distance_to_segment(line[start:end], line[start], line[end]).max()
            <= tolerance
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_simplified_tracks_preserve_shape_with_few_points(request, any_session, data):
    data_dir = request.getfixturevalue(data)
    simplified = simplify_delivery_tracks(any_session, data_dir).toPandas()
    tracks = run_query_with_shared_definitions(
        "SELECT order_id, seq, lat, lon FROM tracks ORDER BY ts", data_dir
    ).to_pandas()
    assert len(simplified.merge(tracks)) == len(simplified) == simplified.seq.nunique()
    tracks["kept"], reference_count = tracks.seq.isin(simplified.seq), 0
    for _, track in tracks.groupby("order_id"):
        line = track[["lon", "lat"]].to_numpy()
        assert_shape_preserved(line, np.flatnonzero(track.kept), 0.0001)
        reference_count += douglas_peucker_count(line, 0.0001)
    assert len(simplified) <= 1.1 * reference_count


def test_line_exceeding_task_limit_matches_douglas_peucker(spark):
    num_points = 150_000
    points_df = spark.range(num_points).selectExpr(
        "0 AS line", "id", "id / 1e3D AS x", "sin(id / 1e4D) AS y"
    )
    retained_indices = sorted(
        row.id
        for row in simplify.simplify_lines(
            points_df, ["line"], "id", "x", "y", 0.01
        ).collect()
    )
    line = np.column_stack(
        [np.arange(num_points) / 1e3, np.sin(np.arange(num_points) / 1e4)]
    )
    assert_shape_preserved(line, retained_indices, 0.01)
    assert len(retained_indices) == douglas_peucker_count(line, 0.01)


@pytest.mark.parametrize("partitions", [4, 200])
def test_long_stationary_and_straight_tracks_simplify_to_endpoints(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    positions_df = session.range(400_000).selectExpr(
        "IF(id % 2 = 0, 'parked', 'straight') AS order_id",
        "id AS seq",
        "timestamp_seconds(id) AS ts",
        "12D + id % 2 * id / 1e6D AS delivery_lat",
        "77D AS delivery_lon",
    )
    assert sorted(row.seq for row in simplify_tracks(positions_df).collect()) == [
        0,
        1,
        399_998,
        399_999,
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_hub_placement_converges_to_low_cost_kmeans_solution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    in_city = "lat BETWEEN 12.728 AND 13.228 AND lon BETWEEN 77.344 AND 77.844"
    points = (
        run_query_with_shared_definitions(
            f"SELECT lat, lon FROM first_sent_orders WHERE {in_city}", data_dir
        )
        .to_pandas()
        .to_numpy()
    )
    num_clusters = min(8, len(np.unique(points, axis=0)))

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_random_init_cost(seed):
        centroids = np.random.default_rng(seed).choice(points, num_clusters)
        for _ in range(25):
            labels = compute_squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in set(labels)]
            )
        return compute_squared_distances(centroids).min(axis=1).sum()

    hubs = (
        dispatch_hub_placement(spark, data_dir).toPandas().sort_values(["lat", "lon"])
    )
    centroids = hubs[["lat", "lon"]].to_numpy()
    labels = compute_squared_distances(centroids).argmin(axis=1)
    assert list(hubs.hub_no) == list(range(1, num_clusters + 1))
    assert list(hubs.order_count) == list(np.bincount(labels))
    assert all(
        math.dist(centroid, points[labels == i].mean(axis=0)) <= 0.0002
        for i, centroid in enumerate(centroids)
    )
    assert (
        compute_squared_distances(centroids).min(axis=1).sum()
        <= 1.05 * min(map(compute_random_init_cost, range(40))) + 1e-18
    )


def test_finds_clusters_closer_than_histogram_resolution(spark):
    points = [(0.0, 0.0)] * 5 + [(0.0, 1e-5), (1e-5, 0.0), (1e-5, 1e-5), (50.0, 50.0)]
    clusters_df = cluster_positions(
        spark.createDataFrame(points, POSITION_SCHEMA), count=5, tolerance=1e-9
    )
    assert sorted(row.point_count for row in clusters_df.collect()) == [1, 1, 1, 1, 5]


def test_hexagon_index_includes_every_valid_ping(spark, awkward_dir):
    hexagon_cells = ping_hexagon_index(spark, awkward_dir).toPandas()
    grid_cells = run_reference_query("ping_grid_index", awkward_dir).to_pandas()
    actual, expected = (
        list(cells.groupby("hour_start").ping_count.sum())
        for cells in (hexagon_cells, grid_cells)
    )
    assert actual == expected
    assert 2 <= hexagon_cells.hex_id.nunique() <= 4
