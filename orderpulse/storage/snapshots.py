"""Versioned snapshots of batch job outputs, fully replaced on each run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderpulse.parallel import run_concurrently
from orderpulse.settings import preferred_settings
from orderpulse.storage import folders

_VERSION_PREFIX = "version-"


def publish_snapshot(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables as the next version under ``path`` and return DataFrames that read the written files.

    The commit is atomic: readers see all tables of the new version or none. The previous version is retained
    for in-flight readers; older versions are deleted if this process wrote them.
    """
    existing_versions = _list_versions(spark, path)
    version_name = f"{_VERSION_PREFIX}{max(existing_versions, default=0) + 1}"
    with preferred_settings(spark), folders.staged(
        spark, path, version_name
    ) as staging_path:
        run_concurrently(
            spark,
            lambda table: tables[table].write.parquet(f"{staging_path}/{table}"),
            tables,
        )
    for version in existing_versions[:-1]:
        folders.remove_if_owned(spark, f"{path}/{_VERSION_PREFIX}{version}")
    snapshot_path = folders.escape_glob(f"{path}/{version_name}")
    return {
        table: spark.read.schema(df.schema).parquet(f"{snapshot_path}/{table}")
        for table, df in tables.items()
    }


def read_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables of the latest version under ``path``, keyed by table name."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"nothing has been published under {path}")
    snapshot_path = f"{path}/{_VERSION_PREFIX}{versions[-1]}"
    return {
        table: spark.read.parquet(folders.escape_glob(f"{snapshot_path}/{table}"))
        for table in sorted(folders.list_names(spark, snapshot_path))
    }


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = folders.list_names(spark, path)
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    )
