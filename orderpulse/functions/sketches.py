"""Fixed-size, mergeable sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    # Hash the values first, because the sketch would otherwise skip empty strings.
    return F.expr(
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_HLL_LG_CONFIG_K})"
    )
