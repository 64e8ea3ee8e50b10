"""Test column functions on edge cases. The malformed inputs are synthetic."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpulse.functions import geo, items, numbers, times
from orderpulse.functions import json_fields as js
from orderpulse.functions.polygons import Polygon, contains, parse_polygon_edges
from orderpulse.schemas import ITEMS_TYPE
from tests.support import evaluate

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def assert_evaluates_to(session, expression, schema, cases):
    assert dict(zip(cases, evaluate(session, expression, schema, list(cases)))) == cases


def test_parse_iso_timestamp_applies_utc_offset(any_session):
    cases = {
        "2025-03-09T12:00:00Z": NOON,
        "2025-03-09T12:00:00.000001+00:00": NOON + MICROSECOND,
        "2025-03-09T12:00:00-00:00": NOON,
        "2025-03-09T17:30:00.5+05:30": NOON + timedelta(seconds=0.5),
        "2025-03-08T18:00:00-18:00": NOON,
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29, tzinfo=UTC),
    }
    assert_evaluates_to(
        any_session, times.parse_iso_timestamp("text"), "text string", cases
    )


def test_parse_iso_timestamp_returns_null_for_invalid_or_incomplete_input(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-13-01",
        "2025-3-09",
        "0000-01-01",
        " 2025-03-09",
        "２０２５-03-09",
    ]
    invalid_times = [
        "24:00:00Z",
        "12:60:00Z",
        "23:59:60Z",
        "12:00Z",
        "12:00:00",
        "12:00:00.Z",
        "12:00:00.1234567Z",
    ]
    invalid_offsets = ["z", "Z\n", "+18:01", "+05:60", "+0530", "+05", " UTC"]
    inputs = [
        None,
        "",
        "2025-03-09 12:00:00Z",
        *(f"{day}T12:00:00Z" for day in invalid_dates),
    ]
    inputs += [
        *(f"2025-03-09T{time}" for time in invalid_times),
        *(f"2025-03-09T12:00:00{offset}" for offset in invalid_offsets),
    ]
    assert_evaluates_to(
        spark, times.parse_iso_timestamp("text"), "text string", dict.fromkeys(inputs)
    )


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(any_session):
    pre_epoch = datetime(1970, 1, 1, tzinfo=UTC) - MICROSECOND
    pre_epoch_hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    schema = "ts timestamp"
    assert_evaluates_to(
        any_session,
        times.floor_time("ts", times.HOUR),
        schema,
        {NOON: NOON, pre_epoch: pre_epoch_hour, None: None},
    )
    assert_evaluates_to(
        any_session,
        times.ceil_time("ts", times.HOUR),
        schema,
        {NOON: NOON, pre_epoch: pre_epoch + MICROSECOND},
    )
    assert_evaluates_to(
        any_session,
        times.next_time_boundary("ts", times.HOUR),
        schema,
        {NOON: NOON + times.HOUR},
    )
    assert_evaluates_to(
        any_session,
        times.to_utc_date("ts"),
        schema,
        {NOON - 12 * times.HOUR: NOON.date(), pre_epoch: date(1969, 12, 31)},
    )
    assert_evaluates_to(
        any_session,
        times.format_utc_timestamp("ts"),
        schema,
        {NOON: "2025-03-09 12:00:00", pre_epoch: "1969-12-31 23:59:59"},
    )
    assert_evaluates_to(
        any_session,
        times.shift_time("ts", -times.DAY),
        schema,
        {NOON: NOON - times.DAY},
    )


def test_from_millis_does_not_overflow(spark):
    in_future = times.from_millis("ms") > times.timestamp_literal(NOON)
    assert_evaluates_to(
        spark,
        in_future,
        "ms bigint",
        {2**63 - 1: True, -(2**63): False, 0: False, None: None},
    )


def test_coordinate_parsers_accept_only_plain_decimals_in_range(spark):
    invalid_inputs = [
        "",
        "NaN",
        "1e1",
        "+1",
        "1.",
        ".5",
        " 1",
        "1\n",
        "1,5",
        "1d",
        "180.0000000000000000001",
        None,
    ]
    valid_cases = {"-0": 0, "007.50": 7.5, "-90": -90, "90.000": 90}
    latitudes = {**valid_cases, **dict.fromkeys([*invalid_inputs, "90.1", "100"])}
    longitudes = {
        **valid_cases,
        **dict.fromkeys(invalid_inputs),
        "179.9": 179.9,
        "-180": -180,
        "100": 100,
    }
    assert_evaluates_to(spark, numbers.parse_latitude("text"), "text string", latitudes)
    assert_evaluates_to(
        spark, numbers.parse_longitude("text"), "text string", longitudes
    )


@pytest.mark.parametrize(
    ("accessor", "cases"),
    [
        (
            js.string,
            {'"7"': "7", '""': "", "7": None, "true": None, "null": None, "{}": None},
        ),
        (js.number, {"7": 7.0, "0.1": 0.1, "1e3": 1000.0, '"7"': None, "true": None}),
        (
            js.identifier,
            {
                "7": 7,
                '"-07"': -7,
                "7.0": None,
                '" 7"': None,
                str(2**63): None,
                f'"{2**63}"': None,
            },
        ),
        (
            js.literal,
            {
                '"1e1"': "1e1",
                "12.5": "12.5",
                "0.00000001": "0.00000001",
                "1e1": None,
                "[1]": None,
            },
        ),
        (
            js.is_object,
            {"{}": True, '{"a": 1}': True, "[]": False, "null": False, '"{}"': False},
        ),
    ],
)
def test_json_accessors_do_not_coerce(spark, accessor, cases):
    assert_evaluates_to(spark, accessor(F.parse_json("text")), "text string", cases)


def test_item_totals_are_exact_and_handle_nulls(spark):
    cancelling_items = [("a", 1, 1e16), ("b", 1, 0.01), ("c", -1, 1e16)]
    baskets = [
        [("a", 1, 0.1)] * 3,
        cancelling_items,
        [],
        [("a", 2, None)],
        [None],
        None,
    ]
    rows = [(basket,) for basket in baskets]
    schema = f"items {ITEMS_TYPE}"
    assert evaluate(spark, items.items_total(), schema, rows) == [
        Decimal("0.3"),
        Decimal("0.01"),
        0,
        None,
        None,
        None,
    ]
    assert evaluate(spark, items.total_quantity(), schema, rows) == [
        3,
        1,
        0,
        2,
        0,
        None,
    ]


def test_distances_match_geodetic_reference_values(spark):
    destinations = [
        (0.0, 0.0),
        (1.0, 0.0),
        (0.0, 1.0),
        (90.0, 0.0),
        (0.0, 180.0),
        (None, 0.0),
    ]
    schema = "lat double, lon double"
    *ellipsoid_distances, antipodal_distance, null_distance = evaluate(
        spark, geo.ellipsoid_m((0.0, 0.0), ("lat", "lon")), schema, destinations
    )
    assert ellipsoid_distances == pytest.approx(
        [0, 110_574.389, 111_319.491, 10_001_965.729], rel=5e-6
    )
    assert antipodal_distance == pytest.approx(20_003_931.459, rel=2e-3)
    assert null_distance is None

    degree_m = geo.EARTH_RADIUS_M * math.pi / 180
    great_circle_distances = evaluate(
        spark, geo.great_circle_m((0.0, 0.0), ("lat", "lon")), schema, destinations
    )
    assert great_circle_distances == pytest.approx(
        [0, degree_m, degree_m, 90 * degree_m, 180 * degree_m, None]
    )


def test_destination_point_round_trips_bearing_and_distance(spark):
    start, end = (12.0, 170.0), ("lat", "lon")
    destinations_df = spark.createDataFrame(
        [start, (12.0001, 170.0), (-40.0, -170.0), (80.0, 3.0)],
        "lat double, lon double",
    )
    trips_df = destinations_df.withColumns(
        {
            "bearing": geo.initial_bearing(start, end),
            "metres": geo.great_circle_m(start, end),
        }
    )
    for row in trips_df.select(
        *end, *geo.destination_point(start, "bearing", "metres")
    ).collect():
        assert row[2:] == pytest.approx(row[:2], abs=1e-9)


CONCAVE_WITH_HOLE = "POLYGON((0 0, 0.9 0.3, 0.9 1, 0.5 0.6, 0 1, 0 0), (0.1 0.3, 0.3 0.3, 0.3 0.5, 0.1 0.5, 0.1 0.3))"
INVALID_POLYGONS = [
    "",
    "POINT(1 1)",
    "POLYGON((0 0, 1 0, 0 0))",
    "POLYGON((0 0, 1 0, 1 1, 0 1))",
    "POLYGON((0 0, 1e0 0, 1 1, 0 0))",
    "POLYGON((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    "POLYGON((0 0, 1 0, 1 1, 0 0), (0 0, 1 0, 1 1, 0 1))",
    "POLYGON((0 0, 1 0, 1 1, 0 0))') OR ('1' = '1",
]


def test_contains_excludes_boundaries_and_holes(spark):
    inside = [(0.05, 0.3), (0.05, 0.5), (0.2, 0.6), (0.8, 0.6), (0.3, 0.1000000001)]
    on_boundary = [
        (0.0, 0.0),
        (0.5, 0.6),
        (0.3, 0.1),
        (0.6, 0.2),
        (0.7, 0.8),
        (0.9, 0.5),
        (0.2, 0.3),
        (0.2, 0.5),
    ]
    outside = [
        (0.2, 0.4),
        (0.5, 0.7),
        (-1.0, 1.0),
        (-1.0, 0.6),
        (0.5, 1.0),
        (None, 0.5),
    ]
    cases = {
        **dict.fromkeys(inside, True),
        **dict.fromkeys(on_boundary + outside, False),
    }
    points_df = spark.createDataFrame(list(cases), "lon double, lat double").withColumn(
        "wkt", F.lit(CONCAVE_WITH_HOLE)
    )
    for edges in (Polygon(CONCAVE_WITH_HOLE).edges(), parse_polygon_edges("wkt")):
        actual_df = points_df.withColumn("edges", edges).select(
            "lon", "lat", contains("edges", "lat", "lon")
        )
        assert {(lon, lat): result for lon, lat, result in actual_df.collect()} == cases


def test_invalid_polygons_raise_as_arguments_and_parse_to_null_in_columns(spark):
    for wkt in INVALID_POLYGONS:
        with pytest.raises(ValueError):
            Polygon(wkt)
    assert_evaluates_to(
        spark, parse_polygon_edges("wkt"), "wkt string", dict.fromkeys(INVALID_POLYGONS)
    )


def test_parse_polygon_edges_handles_many_vertices(spark):
    vertices = [
        f"{math.cos(step / 3200):.6f} {math.sin(step / 3200):.6f}"
        for step in range(20_000)
    ]
    wkt = f"POLYGON(({', '.join([*vertices, vertices[0]])}))"
    assert evaluate(spark, F.size(parse_polygon_edges("wkt")), "wkt string", [wkt]) == [
        20_000
    ]
