"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderpulse.settings import preferred_settings
from orderpulse.storage import folders

_active_folders: list[str] = []


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is accessible to all executors and survives executor loss."""
    folder = folders.create_unique_folder(
        spark, f"{_get_shared_root(spark)}/orderpulse", label
    )
    _active_folders.append(folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage of a result that is read several times. Unlike a cache, the copy survives executor
    loss; unlike ``checkpoint()``, it supports column pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with preferred_settings(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(folders.escape_glob(path))


def cleanup_scratch_folders(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames backed by them become unreadable."""
    while _active_folders:
        folders.remove_if_owned(spark, _active_folders.pop())


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderpulse-"))
    return sc.getCheckpointDir()
