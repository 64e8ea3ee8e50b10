"""JDBC source for the shop's relational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    connections: int = 8,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on the numeric ``id_column``.

    The partition bounds are computed in the database, and Spark pushes down subsequent projections and filters.
    ``options`` holds additional JDBC options, such as credentials.
    """
    jdbc_options = {**(options or {}), "url": url}
    bounds_query = (
        f"SELECT min({id_column}) AS low, max({id_column}) AS high FROM {table}"
    )
    ((low, high),) = spark.read.load(
        format="jdbc", query=bounds_query, **jdbc_options
    ).collect()
    if low is not None:
        jdbc_options.update(
            partitionColumn=id_column,
            lowerBound=int(low),
            upperBound=int(high),
            numPartitions=connections,
        )
    return spark.read.load(format="jdbc", dbtable=table, **jdbc_options)


def user_locations(shop_users: DataFrame) -> DataFrame:
    """Return the user location lookup table used by the order services."""
    return shop_users.select("user_id", "lat", "lon")


def product_prices(products: DataFrame) -> DataFrame:
    """Return the product price lookup table used by the order services."""
    return products.select("product_id", F.col("price").cast("double"))
