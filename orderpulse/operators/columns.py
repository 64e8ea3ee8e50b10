"""Helpers for adding and reshaping DataFrame columns."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without inlining expensive expressions into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression, which re-parses the same
    text for every predicate. Generator output is not inlined, and filters on all other columns are still
    pushed down to the scan.
    """
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.withColumn("_computed", F.explode(F.array(computed_struct))).selectExpr(
        *passthrough_cols, "_computed.*"
    )


def flatten_structs(df: DataFrame, delimiter: str = ".") -> DataFrame:
    """Recursively flatten struct columns, naming each leaf field by its full path."""

    def iter_leaf_paths(
        struct: StructType, prefix: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in struct.fields:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*prefix, field.name))
            else:
                yield (*prefix, field.name)

    return df.selectExpr(
        *(
            f"`{'`.`'.join(path)}` AS `{delimiter.join(path)}`"
            for path in iter_leaf_paths(df.schema, ())
        )
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Union ``columns`` from all DataFrames, prepending a ``label_col`` column with each source's name."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), *columns) for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
