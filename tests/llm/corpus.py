"""Small synthetic corpora and DataFrame helpers for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate columns.
CLASHING_COLUMN_NAMES = """a b base cell chunk copies count doc fingerprint kept least lines n_chars node origin page place point
    rank row score size spans start story target twin value weight word""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no word trigram with the text for another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows covering null, empty, blank, duplicate, very long and non-ASCII values."""
    duplicate_row = (904, random_text(904, 30))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "ÉCOLE  Straße 語 🥞\x00 İ"),
        duplicate_row,
        duplicate_row,
        (904, random_text(905, 30)),
        (None, random_text(906, 30)),
        (-(2**62), random_text(907, 60_000)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with an extra column for each of ``CLASHING_COLUMN_NAMES``."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(2)
        .withColumns({name: F.lit(name) for name in CLASHING_COLUMN_NAMES})
    )


def count_full_row_shuffles(df: DataFrame) -> int:
    """Count the exchanges in the physical plan that shuffle full document rows."""

    def count_shuffles(node) -> int:
        is_full_row_shuffle = (
            node.nodeName() == "Exchange" and "row" in node.schema().fieldNames()
        )
        return is_full_row_shuffle + sum(
            count_shuffles(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan().initialPlan())


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))
