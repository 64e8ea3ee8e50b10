"""The number of courier track rows per task stays bounded as the number of positions grows."""

import pytest
from pyspark.sql import functions as F

from orderpulse.analytics import tracks
from tests.support import physical_plan, collect_sorted_rows

ROWS_PER_TASK = 200


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.orderpulse.hotKeyMinRows", "64")
    session.conf.set("spark.orderpulse.rowsPerTask", str(ROWS_PER_TASK))
    return session


def positions(spark, row_count, hot_key_row_count):
    """Generate synthetic pings for couriers who alternate between four minutes inside the areas and four outside."""
    return spark.range(row_count).selectExpr(
        f"IF(id < {hot_key_row_count}, 'left on', string(id div 16)) AS order_id",
        "id AS seq",
        "timestamp_seconds(60 * id) AS ts",
        "IF(id % 8 < 4, 0.5D, 5D) AS delivery_lat",
        "0.5D AS delivery_lon",
    )


def visits(pings):
    overlapping_areas = [
        (area_id, "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))") for area_id in range(3)
    ]
    return tracks.area_visits(
        pings,
        pings.sparkSession.createDataFrame(
            overlapping_areas, "area_id bigint, wkt string"
        ),
    )


@pytest.mark.parametrize(
    ("count", "in_one_track"), [(3200, 0), (3200, 1600), (9600, 4800)]
)
@pytest.mark.parametrize(
    ("report", "rows_per_position"), [(visits, 3 / 8), (tracks.stops, 1 / 4)]
)
def test_visits_and_stops_are_merged_in_bounded_partitions(
    spark, small_tasks, report, rows_per_position, count, in_one_track
):
    result_df = report(positions(small_tasks, count, in_one_track))
    rows = collect_sorted_rows(result_df.withColumn("task", F.spark_partition_id()))
    partition_ids = [row[-1] for row in rows]
    assert len(rows) == count * rows_per_position
    assert (
        max(map(partition_ids.count, set(partition_ids)))
        <= 4 * ROWS_PER_TASK * rows_per_position
    )
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        report(positions(spark, count, in_one_track))
    )


def test_long_track_is_split_into_bounded_partitions(small_tasks):
    points_df = tracks.build_track_points(positions(small_tasks, 9600, 4800))
    assert (
        max(
            row_count
            for _, row_count in points_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 4 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(("in_one_track", "shuffles"), [(0, 1), (4800, 4)])
def test_partition_sizing_adds_no_extra_shuffle(
    spark, small_tasks, in_one_track, shuffles
):
    for session in (spark, small_tasks):
        plan = physical_plan(visits(positions(session, 9600, in_one_track)))
        assert plan.count("Exchange hashpartitioning") == shuffles
