"""Loaders for product, account and menu files.

The loaders take one row per line of text (``file_name``, ``line_no``, ``line_text``), so a malformed line
does not affect other records and can be reported by file name and line number.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderpulse.functions import json_fields as js
from orderpulse.functions.numbers import parse_plain_decimal
from orderpulse.operators.columns import with_columns_no_inline
from orderpulse.operators.ordered import OrderedGroups, row_number
from orderpulse.sources.messages import parse_json_objects
from orderpulse.storage.scratch import materialize

# Schemas of the two CSV formats. Fields are matched by position.
PRODUCTS_CSV_SCHEMA = (
    "name string, description string, price double, category string, image string"
)
USERS_CSV_SCHEMA = """first_name string, last_name string, email string, residence string,
    lat decimal(10,8), lon decimal(10,8)"""

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_KEY_COLUMNS = ["file_name", "line_no"]


class LoadResult(NamedTuple):
    """The parsed rows and the rejected lines of a load. Each rejected line has a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines. Large files are still read in parallel splits."""
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place_in_split",
        "value AS line_text",
    )
    # The generated ids depend on how splits are packed into tasks, so materialize them before they are read twice.
    lines_df = materialize(lines_df, "lines")
    file_groups = OrderedGroups(
        lines_df, ["file_name"], ["split_start", "place_in_split"]
    )
    return file_groups.scan(lines_df, line_no=row_number()).select(
        *_LINE_KEY_COLUMNS, "line_text"
    )


def load_csv(lines_df: DataFrame, schema: str, id_column: str) -> LoadResult:
    """Parse CSV lines, skipping each file's header, and number the valid rows from 1 by file name and line.

    A line must have exactly the fields of ``schema``, each either free of quotes or fully quoted (otherwise
    ``bad_fields``). A numeric field must be empty, which yields null, or a plain decimal that fits its type
    (otherwise ``bad_number``). String fields are preserved exactly and are never null.
    """
    fields = StructType.fromDDL(schema).fields
    field_exprs = {}
    reason_clauses = [
        f"WHEN fields IS NULL OR size(fields) != {len(fields)} THEN 'bad_fields'"
    ]
    for index, field in enumerate(fields):
        field_sql = _unquote_sql(f"get(fields, {index})")
        if field.dataType == StringType():
            field_exprs[field.name] = F.expr(field_sql)
        else:
            field_exprs[field.name] = parse_plain_decimal(
                field_sql, field.dataType.simpleString()
            )
            reason_clauses.append(
                f"WHEN {field_sql} != '' AND {field.name} IS NULL THEN 'bad_number'"
            )
    parsed_df = (
        with_columns_no_inline(
            lines_df.filter("line_no != 1"), fields=_split_csv_fields("line_text")
        )
        .withColumns(field_exprs)
        .withColumn("reason", F.expr(f"CASE {' '.join(reason_clauses)} END"))
    )
    valid_df = parsed_df.filter("reason IS NULL").select(
        *_LINE_KEY_COLUMNS, *field_exprs
    )
    numbered_df = OrderedGroups(lines_df, [], _LINE_KEY_COLUMNS).scan(
        valid_df, **{id_column: row_number()}
    )
    return LoadResult(
        numbered_df.select(id_column, *valid_df.columns),
        parsed_df.filter("reason IS NOT NULL").select(
            *_LINE_KEY_COLUMNS, "line_text", "reason"
        ),
    )


def load_menu(lines_df: DataFrame) -> LoadResult:
    """Parse JSON lines into menu entries with their crusts, sizes and prices per size."""
    parsed_df = parse_json_objects(lines_df, body="line_text")
    body = F.col("body")
    prices = F.transform_values(
        js.get_map(body, "prices"),
        lambda _, price: parse_plain_decimal(js.literal(price)),
    )
    size_prices = F.sort_array(F.map_entries(prices)).cast(
        "array<struct<size_name: string, price: double>>"
    )
    menu_df = parsed_df.filter("body IS NOT NULL").select(
        *_LINE_KEY_COLUMNS,
        *(
            js.string(body, name).alias(name)
            for name in ("name", "description", "category", "image")
        ),
        parse_plain_decimal(js.literal(body, "price")).alias("price"),
        _get_string_array(body, "crusts").alias("crusts"),
        _get_string_array(body, "crustSizes").alias("crust_sizes"),
        size_prices.alias("size_prices"),
    )
    return LoadResult(
        menu_df,
        parsed_df.filter("body IS NULL").selectExpr(
            *_LINE_KEY_COLUMNS, "line_text", "'bad_json' AS reason"
        ),
    )


def _split_csv_fields(line_column: str) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if the quoting is malformed.

    Spark's CSV parser cannot detect this: it repairs stray quotes, pads short lines and drops some characters.
    """
    terminated_line = F.concat(line_column, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"))
    return F.when(terminated_line.rlike(rf"^(?:{_CSV_FIELD_PATTERN},)++\z"), fields)


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _get_string_array(body: Column, field_name: str) -> Column:
    return F.transform(
        js.get_array(body, field_name), lambda element: js.string(element)
    )
