"""Store a tokenized corpus in grammar-compressed shards with random access by document.

A store is a directory with two Parquet tables, so Spark commits it atomically and it works on any file system:

``shards``  One row per shard of whole documents, in ascending ``doc_id`` order by (``part``, ``offset``). ``part``
            is the writer's partition ID and ``offset`` is the shard's token offset within that partition.
            ``doc_ids`` and ``doc_lengths`` list its documents, bounded by ``first_doc_id`` and ``last_doc_id``.
            The other columns hold the arrays of a :class:`~orderpulse.llm.grammar.Grammar`, each serialized as a
            one-byte integer width followed by little-endian unsigned integers.
``parts``   One row per partition, with its global token offset in ``part_start``.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.batches import iter_slices
from orderpulse.llm.grammar import Grammar
from orderpulse.llm.sharing import broadcast_with_code
from orderpulse.llm.tokenizing import TextEncoder
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.folders import escape_glob

register_pickle_by_value(__name__)

_DOCS_PER_BATCH = 1024
_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARDS_SCHEMA = (
    "part long, offset long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids array<long>, "
    f"doc_lengths array<long>, {', '.join(f'{name} binary' for name in _GRAMMAR_FIELDS)}"
)
_PARTS_SCHEMA = "part long, part_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    docs_df: DataFrame,
    path: str,
    encoder: TextEncoder,
    *,
    end_id: int,
    shard_tokens: int = 2**18,
) -> None:
    """Tokenize each (``doc_id``, ``text``) row, append ``end_id`` and write a new token store to ``path``.

    Null text is treated as empty and yields only ``end_id``. Null document IDs sort last, and rows with duplicate
    IDs are all written, ordered by text hash. A shard is closed once it reaches ``shard_tokens``. Documents are
    never split, so a shard can exceed that size.
    """
    spark = docs_df.sparkSession
    encoder_bc = broadcast_with_code(spark, encoder)
    end_bytes = end_id.to_bytes(4, "little")

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_slices(batch, _DOCS_PER_BATCH)
        )
        rows = (
            row
            for chunk in chunks
            for row in zip(
                chunk["doc_id"].to_pylist(), encoder_bc.value.encode(chunk["text"])
            )
        )
        offset = 0
        for shard in _iter_shards(
            ((doc_id, token_bytes + end_bytes) for doc_id, token_bytes in rows),
            shard_tokens,
        ):
            yield _build_shard_batch(
                TaskContext.get().partitionId(), offset, *map(list, zip(*shard))
            )
            offset += sum(len(token_bytes) for _, token_bytes in shard) // 4
        # Workers are reused across tasks and would otherwise retain the memory of their largest allocation.
        pa.default_memory_pool().release_unused()

    input_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    sort_cols = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_df = input_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Use small row groups so that reading one document does not load a whole file.
    writer = sorted_df.mapInArrow(compress_partition, _SHARDS_SCHEMA).write.option(
        "parquet.block.size", 8 * 2**20
    )
    writer.option("parquet.page.size.row.check.min", 4).parquet(f"{path}/shards")

    # There is only one row per write task, so an unpartitioned window is safe.
    totals_df = (
        _read_table(spark, path, "shards", _SHARDS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
    )
    totals_df.selectExpr(
        "part", "sum(total) OVER (ORDER BY part) - total AS part_start"
    ).write.parquet(f"{path}/parts")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a token store as one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).
    If ``doc_ids`` is given, only the matching shards are read and only the requested documents are decompressed.
    """
    shards_df = _read_table(spark, path, "shards", _SHARDS_SCHEMA)
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        range_filter = f"first_doc_id <= {max(requested_ids, default=0)} AND last_doc_id >= {min(requested_ids, default=0)}"
        shards_df = shards_df.filter(range_filter).filter(
            F.exists("doc_ids", lambda doc_id: doc_id.isin(requested_ids))
        )

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield _extract_documents(
                    batch.slice(row_idx, 1).to_pylist()[0], requested_ids
                )

    return shards_df.join(
        F.broadcast(_read_table(spark, path, "parts", _PARTS_SCHEMA)), "part"
    ).mapInArrow(decompress_partition, _DOCUMENTS_SCHEMA)


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{escape_glob(path)}/{table}")


def _iter_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard, token_count = [], 0
    for doc_id, token_bytes in documents:
        shard.append((doc_id, token_bytes))
        token_count += len(token_bytes) // 4
        if token_count >= shard_tokens:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _build_shard_batch(
    partition_id: int, offset: int, doc_ids: list[int | None], encoded_docs: list[bytes]
) -> pa.RecordBatch:
    token_ids = np.frombuffer(b"".join(encoded_docs), "<u4")
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    scalar_cols = {
        "part": partition_id,
        "offset": offset,
        "n_tokens": len(token_ids),
        "first_doc_id": non_null_ids[0],
        "last_doc_id": non_null_ids[-1],
    }
    array_cols = {
        "doc_ids": doc_ids,
        "doc_lengths": [len(doc) // 4 for doc in encoded_docs],
    }
    return pa.record_batch(
        {name: pa.array([value], pa.int64()) for name, value in scalar_cols.items()}
        | {
            name: pa.array([values], pa.list_(pa.int64()))
            for name, values in array_cols.items()
        }
        | {
            name: pa.array([_pack_ints(values)])
            for name, values in vars(Grammar.of(token_ids)).items()
        }
    )


def _extract_documents(shard: dict, requested_ids: set[int] | None) -> pa.RecordBatch:
    grammar = Grammar(*(_unpack_ints(shard[name]) for name in _GRAMMAR_FIELDS))
    doc_ids, lengths = pa.array(shard["doc_ids"], pa.int64()), np.array(
        shard["doc_lengths"]
    )
    starts = lengths.cumsum() - lengths
    if requested_ids is None:
        token_ids = grammar.ids(0, shard["n_tokens"])
    else:
        mask = [doc_id in requested_ids for doc_id in shard["doc_ids"]]
        doc_ids, starts, lengths = doc_ids.filter(mask), starts[mask], lengths[mask]
        token_ids = np.concatenate(
            [grammar.ids(start, end) for start, end in zip(starts, starts + lengths)]
        )
    byte_offsets = np.concatenate([[0], 4 * lengths.cumsum()]).astype(np.int32)
    packed_ids = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, *map(pa.py_buffer, (byte_offsets, token_ids.astype("<u4")))],
    )
    starts = shard["part_start"] + shard["offset"] + starts
    return pa.record_batch(
        [doc_ids, starts, lengths, packed_ids], ["doc_id", "start", "n_tokens", "ids"]
    )


def _pack_ints(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack_ints(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[1:], f"<u{packed[0]}")
