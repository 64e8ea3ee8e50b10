"""Batch and streaming readers for a folder of Parquet input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderpulse.schemas import INPUT_SCHEMAS
from orderpulse.settings import get_trigger_limits
from orderpulse.storage.folders import escape_glob


class Dataset:
    """Reader for the input tables under ``folder``, each stored as a file or folder named ``<table>.parquet``.

    ``name_overrides`` maps a table name to its name in storage, where the two differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = escape_glob(str(folder).rstrip("/"))
        self._names = name_overrides or {}

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self._folder}/{self._file(name)}"
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table in bounded micro-batches. Files are read oldest first, which may not match ``seq`` order."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).options(
            **get_trigger_limits(self.spark)
        )
        # A file stream requires a folder or a glob. The braces form a glob that also matches a single file.
        return reader.parquet(f"{self._folder}/{{{self._file(name)}}}")

    def _file(self, name: str) -> str:
        return escape_glob(f"{self._names.get(name, name)}.parquet")
