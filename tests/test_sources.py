"""Tests for decoders, loaders and connectors. The malformed messages and lines are synthetic."""

import json
from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderpulse.plans import ingestion, loading
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.sources import imports, topics
from orderpulse.sources.database import read_jdbc_table
from orderpulse.sources.messages import EventTopics, decode_events, parse_json_objects
from orderpulse.storage.snapshots import read_snapshot
from tests import awkward_data
from tests.comparison import assert_same_rows
from tests.support import collect_sorted_rows


def test_parser_accepts_only_a_single_json_object(spark):
    valid_inputs = ["{}", ' \n{"a": [1, {"b": null}]}\t']
    invalid_inputs = [
        None,
        "",
        "null",
        '"{}"',
        "[{}]",
        "{} {}",
        "{},{}",
        "{},1",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    parsed_df = parse_json_objects(
        spark.createDataFrame(zip(valid_inputs + invalid_inputs), "text string"),
        body="text",
    )
    assert [
        row.text
        for row in parsed_df.filter("body IS NOT NULL").select("text").collect()
    ] == valid_inputs


def test_invalid_optional_field_is_nulled_without_affecting_others(spark):
    order = {
        "id": "a",
        "createdAt": DEFAULT_NOW.isoformat(),
        "userId": "10000000001",
        "price": "12.5",
        "deliveryLat": 12.5,
        "deliverylon": "77",
        "items": [
            {"productId": 7, "quantity": 2**31, "price": 1},
            None,
            "text",
            {"quantity": 2, "extra": []},
        ],
    }
    messages_df = spark.createDataFrame(
        [("sales", 1, json.dumps(order))], "topic string, seq bigint, msg_value string"
    )
    decoded = decode_events(messages_df, EventTopics(orders="sales")).first()
    assert (decoded.reason, decoded.user_id, decoded.price) == (None, 10000000001, None)
    assert (decoded.delivery_lat, decoded.delivery_lon) == (12.5, None)
    assert decoded["items"] == [(None, None, 1.0), None, None, (None, 2, None)]


def test_coordinates_accept_quoted_or_unquoted_long_decimals_but_not_exponents(spark):
    long_decimal = "12.5" + "0" * 39
    messages = [
        ("pings", seq, f'{{"deliveryLat": {lat} }}')
        for seq, lat in enumerate([long_decimal, f'"{long_decimal}"', "1.25e1"])
    ]
    decoded_df = decode_events(
        spark.createDataFrame(messages, "topic string, seq bigint, msg_value string")
    )
    assert collect_sorted_rows(decoded_df.select("seq", "delivery_lat")) == [
        (0, 12.5),
        (1, 12.5),
        (2, None),
    ]


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    payload = (
        f'{{"id": "first", "id": "last", "updatedAt": "{DEFAULT_NOW.isoformat()}"}}'
    )
    message = {
        "seq": 1,
        "topic": "statuses",
        "msg_value": payload,
        "arrived_at": DEFAULT_NOW,
    }
    data_dir = awkward_data.write_tables(tmp_path, {"topic_messages": [message]})
    assert ingestion.quarantine_bad_messages(spark, data_dir).isEmpty()
    assert ingestion.decode_status_messages(spark, data_dir).first().order_id == "last"


def test_strict_mode_fails_on_malformed_json_only(spark, awkward_dir, tmp_path):
    with pytest.raises(PySparkException, match="malformed JSON in topic"):
        ingestion.quarantine_bad_messages(spark, awkward_dir, strict=True)
    messages = [
        {"seq": seq, "topic": "orders", "msg_value": payload}
        for seq, payload in enumerate([None, "{}"])
    ]
    well_formed_dir = awkward_data.write_tables(tmp_path, {"topic_messages": messages})
    reasons_df = ingestion.quarantine_bad_messages(
        spark, well_formed_dir, strict=True
    ).select("reason")
    assert collect_sorted_rows(reasons_df) == [("no_id",), ("no_value",)]


csv_text = st.text(alphabet="\",\\ \t#'aé🥞\r\0\u2028\ufeff", max_size=5)


@given(
    records=st.lists(
        st.tuples(csv_text, csv_text, st.booleans()), min_size=150, max_size=200
    )
)
def test_csv_loader_round_trips_arbitrary_text(spark, records):
    def encode_field(text, always_quote):
        return (
            '"' + text.replace('"', '""') + '"'
            if always_quote or set(text) & set('",')
            else text
        )

    lines = [
        ("f", n, f"{encode_field(a, quote)},1,{encode_field(b, quote)}")
        for n, (a, b, quote) in enumerate(records, 2)
    ]
    lines_df = spark.createDataFrame(
        lines, "file_name string, line_no bigint, line_text string"
    )
    loaded_df = imports.load_csv(
        lines_df, "a string, n double, b string", "id"
    ).rows.orderBy("id")
    assert loaded_df.select("id", "a", "b").collect() == [
        (n, a, b) for n, (a, b, _) in enumerate(records, 1)
    ]


def test_load_stores_rejected_lines_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = loading.load_users_csv(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toArrow()
    assert_same_rows(
        loading.load_users_csv(spark, awkward_dir, output_dir=str(tmp_path)),
        first_result,
    )
    snapshot = read_snapshot(spark, str(tmp_path))
    assert collect_sorted_rows(
        snapshot["users"].select(
            "user_id", "lat", "lon", F.expr("created_at = updated_at")
        )
    ) == [
        (1, Decimal("12.12345679"), Decimal("-77.12345679"), True),
        (2, Decimal("99.99999999"), None, True),
    ]
    assert collect_sorted_rows(snapshot["rejected"].drop("line_text")) == [
        ("u.csv", 4, "bad_number"),
        ("u.csv", 5, "bad_number"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for file_name, line_count in (("long.txt", 9000), ("short.txt", 3)):
        (tmp_path / file_name).write_text(
            "".join(f"{n}\n" for n in range(1, line_count + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = imports.read_lines(session, str(tmp_path))
    assert lines_df.filter("string(line_no) = line_text").count() == 9003


def test_messages_round_trip_through_kafka_record_format(spark):
    messages_df = topics.to_messages(
        spark.range(3), "id", F.expr("struct(id, 'é' AS text)"), seq="id"
    )
    records_df = topics.to_kafka_records(messages_df).selectExpr(
        "*",
        "'t' AS topic",
        "int(string(key)) AS partition",
        "5L AS offset",
        "current_timestamp() AS timestamp",
    )
    received_df = topics.from_kafka_records(records_df)
    assert_same_rows(received_df.select(*messages_df.columns), messages_df)
    assert received_df.select("seq").distinct().count() == 3


def test_kafka_stream_starts_from_earliest_offset():
    session = MagicMock()
    topics.KafkaTopic(session, "broker.invalid:9092", "orders").stream()
    options = session.readStream.load.call_args.kwargs
    assert (options["format"], options["subscribe"], options["startingOffsets"]) == (
        "kafka",
        "orders",
        "earliest",
    )


@pytest.mark.parametrize(
    ("id_range", "bounds"), [((3, 90), (3, 90, 4)), ((None, None), (None, None, None))]
)
def test_jdbc_read_is_partitioned_by_id_range(id_range, bounds):
    session = MagicMock()
    session.read.load.return_value.collect.return_value = [id_range]
    read_jdbc_table(
        session, "jdbc:mysql://db.invalid/shop", "users", "id", connections=4
    )
    options = session.read.load.call_args.kwargs
    assert options["dbtable"] == "users"
    assert (
        tuple(map(options.get, ("lowerBound", "upperBound", "numPartitions"))) == bounds
    )
