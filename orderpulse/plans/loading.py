"""Batch jobs that load and publish master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.plans.defaults import resolve_output_dir
from orderpulse.sources import database, imports
from orderpulse.sources.dataset import Dataset
from orderpulse.sources.topics import FileTopic, from_messages, to_messages
from orderpulse.storage.snapshots import publish_snapshot


def load_products_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the catalog CSV into a products table with sequential IDs, quarantining rejected lines."""
    result = imports.load_csv(
        _lines(spark, data_dir, "products"), imports.PRODUCTS_CSV_SCHEMA, "product_id"
    )
    return _store(result, "products", output_dir)


def load_users_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the accounts CSV into a users table with sequential IDs, quarantining rejected lines."""
    result = imports.load_csv(
        _lines(spark, data_dir, "users"), imports.USERS_CSV_SCHEMA, "user_id"
    )
    return _store(result, "users", output_dir)


def load_menu_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the menu JSON lines into a table with crusts, sizes and prices per size, quarantining rejected lines."""
    return _store(
        imports.load_menu(_lines(spark, data_dir, "menu")), "menu", output_dir
    )


def publish_product_snapshot(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each product as a keyed JSON message and return the decoded messages."""
    payload = F.expr(
        "struct(string(product_id) AS id, name, description, category, double(price) AS price, image)"
    )
    topic = FileTopic(spark, resolve_output_dir(spark, output_dir))
    messages = to_messages(
        Dataset(spark, data_dir).table("products"), "product_id", payload
    )
    label = f"snapshot-{len(topic.labels())}"
    topic.publish(messages, label)
    schema = (
        "name string, description string, category string, price double, image string"
    )
    return from_messages(topic.read_delivery(label), schema).drop("headers")


def extract_order_lookups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the user location and product price lookup tables for the order services, and return their union."""
    source = Dataset(spark, data_dir)
    lookups = {
        "users": database.user_locations(source.table("shop_users")),
        "products": database.product_prices(source.table("products")),
    }
    snapshot = publish_snapshot(spark, resolve_output_dir(spark, output_dir), lookups)
    users = snapshot["users"].selectExpr(
        "'users' AS source", "user_id AS record_id", "lat", "lon"
    )
    products = snapshot["products"].selectExpr(
        "'products' AS source", "product_id AS record_id", "price"
    )
    return users.unionByName(products, allowMissingColumns=True)


def _lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .table("import_lines")
        .filter(F.col("file_kind") == kind)
    )


def _store(result: imports.LoadResult, name: str, output_dir: str | None) -> DataFrame:
    spark = result.rows.sparkSession
    timestamped = result.rows.selectExpr(
        "*", "current_timestamp() AS created_at", "current_timestamp() AS updated_at"
    )
    snapshot = publish_snapshot(
        spark,
        resolve_output_dir(spark, output_dir),
        {name: timestamped, "rejected": result.rejected},
    )
    return snapshot[name].drop("created_at", "updated_at")
