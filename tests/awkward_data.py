"""Small synthetic input tables in which edge cases are overrepresented.

Timestamps fall on, and one microsecond either side of, every boundary the jobs use. Keys are skewed: one order ID and
one user account for a third of the rows. Positions lie on the edges and vertices of the delivery areas. Every field
that can be null or malformed includes such values.
"""

import json
import random
from datetime import timedelta, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderpulse.domain import LIFECYCLE
from orderpulse.functions.times import to_micros
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.schemas import INPUT_SCHEMAS

HOUR = 3600
AGES = [
    -5 * HOUR,
    -30,
    0,
    10,
    20,
    59,
    60,
    61,
    90,
    120,
    180,
    HOUR,
    *(n * HOUR for n in (2, 4, 6, 8, 24, 26, 50)),
]
LAGS = [
    0,
    0,
    0,
    1,
    1,
    10,
    70,
    100,
    130,
    -45,
    -30 * HOUR,
    4 * HOUR,
    4 * HOUR + 1e-6,
    9 * HOUR,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-03-15T14:00:00",
    "2025-02-30T10:00:00Z",
    "2025-03-15T24:00:00Z",
    "1742049000000",
]
# These parse successfully, but fall in the years 0 and 10000 when converted to UTC.
EXTREME_TIMESTAMPS = ["0001-01-01T00:00:00+05:30", "9999-12-31T23:59:59-18:00"]
ORDER_IDS = ["busy"] * 12 + [f"order-{n}" for n in range(22)] + ["", "Busy"]
USER_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 2**40, 99, None]
PRODUCT_IDS = [
    "7",
    "7",
    "7",
    "007",
    " 7",
    "1",
    "2",
    "3",
    "4",
    "5",
    "6",
    "8",
    "é",
    "",
    "never",
    None,
]
STATUSES = [
    *LIFECYCLE,
    "BEING_COOKED",
    "DELIVERED",
    "OUT_FOR_DELIVERY",
    "delivered",
    "BEING_COOKED ",
    "",
    None,
]
POSITIONS = [
    *[("12.97", "77.59")] * 4,
    ("12.9701", "77.5901"),
    ("12.971", "77.591"),
    ("12.96", "77.59"),
    ("12.98", "77.60"),
    ("12.975", "77.585"),
    ("12.968", "77.617"),
    ("12.968", "77.617"),
    ("12.99", "77.61"),
]
INVALID_POSITIONS = [
    (None, "77.59"),
    ("12,97", "77.59"),
    ("91.5", "77.59"),
    ("12.97", "NaN"),
    ("1e1", "77"),
    ("", ""),
]
AREAS = [
    "POLYGON((77.58 12.96, 77.60 12.96, 77.60 12.98, 77.58 12.98, 77.58 12.96))",
    "POLYGON((77.58 12.96, 77.61 12.99, 77.58 12.99, 77.58 12.96))",
    "POLYGON((77.58 12.96, 77.63 12.96, 77.61 12.99, 77.58 12.96))",
    "\n POLYGON ( (77.5 12.9,77.5 13.1,77.7 13.1,77.7 12.9,77.50 12.90) ,\n"
    "(77.59 12.97,77.60 12.97,77.60 12.99,77.59 12.99,77.59 12.97) )\n",
    "POLYGON((-179 -89, 179 -89, 179 89, -179 89, -179 -89))",
    "POLYGON((-24.5 -31.5, -24 -31.5, -24 -31, -24.5 -31.5))",
    "POLYGON((77.58 12.96, 77.60 12.96, 77.60 12.98, 77.58 12.98))",
    "polygon((77.58 12.96, 77.61 12.99, 77.58 12.99, 77.58 12.96))",
    "POLYGON EMPTY",
    None,
]
FILES = {
    ("products", "b.csv"): [
        'Soup,"Hot, with ""leek""",4.5,soups,',
        ' Tea ,back\\slash,"",,"x"',
        ' Tea ,back\\slash,"",,"x"',
        "Bun,,1e2,bread,",
        'Bun,"open,2,bread,',
        'B"un,,2,bread,',
        "Bun,,2,bread",
        "",
    ],
    ("products", "B.csv"): [
        "#1 crêpe 🥞,null,-0.25,NULL,\\N",
        ",,,,",
        '"""","a\\",007,"",""',
        "a,b,1,c,d,e",
    ],
    ("users", "u.csv"): [
        'Ana,,ana@example.invalid,"1, High Road",12.123456785,-77.123456785',
        "Bo,B,,,99.999999994,",
        "Cy,C,,,99.999999995,1",
        "Di,D,,, 12,1",
    ],
    ("menu", "m.jsonl"): [
        '{"name": "Pie", "price": "3.50", "crusts": ["Rye", "Rye"], "prices": {"b": "2", "a": "x", "B": "1"}}',
        '{"Name": "Pie", "description": null, "price": "free", "crusts": [], "crustSizes": [], "prices": {}}',
        '{"name": "Pie"} {"name": "Tart"}',
        '[{"name": "Pie"}]',
        '{"name": "Pi',
    ],
}


@cache
def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    logs = {
        "order_events": _make_log(rng, [_order(rng) for _ in range(110)]),
        "status_events": _make_log(rng, [_status(rng) for _ in range(260)]),
        "delivery_pings": _make_log(rng, [_make_ping(rng) for _ in range(420)]),
        "product_changes": _make_log(
            rng, _make_changes(rng, "product_id", PRODUCT_IDS[:-2], _make_product, 70)
        ),
        "user_changes": _make_log(
            rng, _make_changes(rng, "user_id", [1, 1, 2, 3, 2**40], _make_account, 25)
        ),
    }
    return {
        **logs,
        **_make_messages(rng, logs),
        "products": [{"product_id": n, **_make_product(rng)} for n in range(1, 9)],
        "shop_users": [{"user_id": n, **_make_account(rng)} for n in range(1, 7)],
        "delivery_areas": [
            {"area_id": n, "area_name": "AB"[n % 2], "wkt": wkt}
            for n, wkt in enumerate(AREAS)
        ],
        "import_lines": [
            {
                "file_name": name,
                "line_no": line_no,
                "file_kind": kind,
                "line_text": text,
            }
            for (kind, name), lines in FILES.items()
            for line_no, text in enumerate([lines[0], *lines], 1)
        ],
    }


@cache
def tables_with_extreme_times() -> dict[str, list[dict]]:
    """Return ``tables()`` with the minimum timestamp at each event log's start and middle, the maximum at its end."""
    logs, rng = dict(tables()), random.Random(2)
    for name, time_field, fields in (
        (
            "order_events",
            "created_at",
            {"items": [{"product_id": "7", "quantity": 1, "price": 2.5}]},
        ),
        ("status_events", "updated_at", {"status": "BEING_COOKED"}),
        (
            "delivery_pings",
            "updated_at",
            {"status": "IN_TRANSIT", "delivery_lat": "12.97", "delivery_lon": "77.59"},
        ),
    ):
        rows = logs[name]
        templates = zip(
            (rows[0], rows[len(rows) // 2], rows[-1]),
            (EXTREME_TIMESTAMPS[0], *EXTREME_TIMESTAMPS),
        )
        new_rows = [
            {**row, **fields, "seq": row["seq"] + 2, "order_id": ts, time_field: ts}
            for row, ts in templates
        ]
        logs[name] = [
            {**row, "seq": 3 * n}
            for n, row in enumerate(sorted(rows + new_rows, key=lambda row: row["seq"]))
        ]
    return {**logs, **_make_messages(rng, logs)}


def write_tables(
    data_dir: Path, rows_by_table: dict[str, list[dict]], file_name: str = "part-0"
) -> str:
    """Add a Parquet file to each input table in ``data_dir``; tables missing from ``rows_by_table`` get an empty one."""
    for table, ddl in INPUT_SCHEMAS.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(table, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_incoming")
        (table_dir / "_incoming").rename(table_dir / f"{file_name}.parquet")
    return str(data_dir)


def _make_log(chance: random.Random, records: list[dict]) -> list[dict]:
    """Add duplicate records and assign sequence numbers in approximate arrival order."""
    records = records + chance.sample(records, len(records) // 10)
    records.sort(
        key=lambda record: record["arrived_at"]
        + timedelta(seconds=chance.uniform(0, 30))
    )
    return [{"seq": 3 * index, **record} for index, record in enumerate(records)]


def _make_event(chance: random.Random, time_field: str) -> dict:
    ts = DEFAULT_NOW - timedelta(
        seconds=chance.choice(AGES), microseconds=chance.choice([0, 0, 1, -1])
    )
    tz = timezone(timedelta(minutes=chance.choice([0, 330, -18 * 60, 18 * 60])))
    return {
        "order_id": (
            chance.choice(ORDER_IDS)
            if chance.random() < 0.97
            else f"stray-{chance.random()}"
        ),
        time_field: (
            ts.astimezone(tz).isoformat()
            if chance.random() < 0.92
            else chance.choice(INVALID_TIMESTAMPS)
        ),
        "arrived_at": ts + timedelta(seconds=chance.choice(LAGS)),
    }


def _make_position(chance: random.Random) -> dict:
    lat, lon = chance.choice(
        POSITIONS if chance.random() < 0.9 else [*INVALID_POSITIONS, ("-31.4", "-24.1")]
    )
    return {"delivery_lat": lat, "delivery_lon": lon}


def _order(chance: random.Random) -> dict:
    def make_item() -> dict | None:
        quantity = chance.choice([1, 1, 2, 3, 0, None])
        price = chance.choice([0.1, 0.1, 0.7, 2.5, 2.504, None])
        item = {
            "product_id": chance.choice(PRODUCT_IDS),
            "quantity": quantity,
            "price": price,
        }
        return item if chance.random() < 0.95 else None

    return {
        **_make_event(chance, "created_at"),
        **_make_position(chance),
        "user_id": chance.choice(USER_IDS),
        "price": chance.choice([0.3, 0.0, 2.5, 1234.56, -7.25, None]),
        "items": (
            [make_item() for _ in range(chance.choice([0, 1, 1, 2, 3, 7]))]
            if chance.random() < 0.93
            else None
        ),
    }


def _status(chance: random.Random) -> dict:
    return {**_make_event(chance, "updated_at"), "status": chance.choice(STATUSES)}


def _make_ping(chance: random.Random) -> dict:
    status = chance.choice(["IN_TRANSIT"] * 5 + ["DELIVERED", "in_transit", None])
    return {
        **_make_event(chance, "updated_at"),
        **_make_position(chance),
        "status": status,
    }


def _make_product(chance: random.Random) -> dict:
    return {
        "name": chance.choice(
            ["Soup", "soup", "Soup ", 'The "Big" One', "Crêpe 🥞", "￮", "", None]
        ),
        "description": chance.choice(["two\nlines \\ and a\ttab", "", None]),
        "category": chance.choice(["a", "A", "b", "c", "d", "é", "", None]),
        "price": chance.choice([0.1, 2.5, 0.7, None]),
        "image": chance.choice(["https://img.example.invalid/1.png", "", None]),
    }


def _make_account(chance: random.Random) -> dict:
    lat, lon = chance.choice(
        [("12.97", "77.59"), ("12.971", "77.591"), ("13.1", "77.7")] * 2
        + [("95", "77")]
    )
    return {
        "first_name": chance.choice(["Ana", " ", None]),
        "lat": Decimal(lat),
        "lon": Decimal(lon),
    }


def _make_changes(
    chance: random.Random, key_column: str, ids: list, make_row, count: int
) -> list[dict]:
    changes = []
    for _ in range(count):
        ts = DEFAULT_NOW - timedelta(seconds=chance.choice([*AGES, *[99 * HOUR] * 12]))
        op = chance.choice(["u"] * 10 + ["d", None])
        changes.append(
            {
                key_column: chance.choice(ids),
                "op": op,
                "row_before": (
                    make_row(chance) if op and chance.random() < 0.8 else None
                ),
                "row_after": make_row(chance) if op == "u" else None,
                "ts_ms": to_micros(ts) // 1000 if op else None,
                "arrived_at": ts
                + timedelta(seconds=chance.choice([0, 0, 1, 3 * HOUR])),
            }
        )
    return changes


def _make_messages(
    chance: random.Random, logs: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Serialize events and catalog changes as raw JSON messages, mixing in redeliveries and malformed messages."""
    malformed = [
        None,
        "",
        "null",
        "42",
        '{"id": "x"',
        '[{"id": "x"}]',
        '{"id": 5}',
        '{"ID": "x"}',
        '{"id": "x"} x',
    ]
    events, catalog = [], []
    for topic, table in (
        ("orders", "order_events"),
        ("statuses", "status_events"),
        ("pings", "delivery_pings"),
    ):
        for record in logs[table]:
            body = _to_camel_case(
                {
                    name: value
                    for name, value in record.items()
                    if name not in ("seq", "arrived_at")
                }
            )
            value = json.dumps(
                {"id": body.pop("orderId"), **body}, indent=chance.choice([None, 1])
            )
            message = {
                **record,
                "topic": topic,
                "msg_key": chance.choice(["key", None]),
                "msg_value": value,
            }
            events.append(message)
            if chance.random() < 0.1:
                events.append(
                    {
                        **message,
                        "seq": record["seq"] + 1,
                        "msg_value": chance.choice(malformed),
                    }
                )
    events.sort(key=lambda message: message["arrived_at"])
    events += [{**events[0], "topic": "Orders"}, *chance.sample(events, 40)]

    for change in logs["product_changes"]:
        key, value = {"id": change["product_id"]}, {
            "after": change["row_after"],
            "op": change["op"],
        }
        if chance.random() < 0.7:
            key, value = (
                {"schema": {}, "payload": payload} for payload in (key, value)
            )
        message = {
            **change,
            "msg_key": json.dumps(key),
            "msg_value": json.dumps(value) if change["op"] else None,
        }
        corruption = chance.choice(
            [
                {"msg_key": None},
                {"msg_key": '{"payload": null, "id": 7}'},
                {"msg_value": '{"aft'},
            ]
        )
        catalog += [message, {**message, "seq": change["seq"] + 1, **corruption}]
    return {"topic_messages": events, "catalog_messages": catalog}


def _to_camel_case(value):
    if isinstance(value, dict):
        return {
            name[0] + name.title().replace("_", "")[1:]: _to_camel_case(field)
            for name, field in value.items()
        }
    return list(map(_to_camel_case, value)) if isinstance(value, list) else value
