"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.batches import iter_slices, iter_texts
from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# The lowest level at which zstandard searches a dictionary thoroughly.
_COMPRESSION_LEVEL = 6
# Compress chunks independently; otherwise a long text would match its own history instead of the dictionary.
_CHUNK_BYTES = 2048
# Zstandard only compresses a chunk if that saves several bytes. Without padding, all languages tie on short texts.
_COMPRESSIBLE_TAIL = bytes(64)
_FRAME_BYTES = 11
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Text in scripts without spaces is split into dictionary entries of this many characters.
_MAX_ENTRY_LENGTH = 24


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content zstandard dictionary per language, ordered from most to least common language."""

    dictionaries: Mapping[str, bytes]

    def identify(self, text: Column, min_margin: float = 0.02) -> Column:
        """Predict the language of each full text as a struct of ``lang_pred``, ``score`` and ``rejected``.

        ``score`` is the margin: the fraction of bytes the best dictionary saves over the second best (or over an empty
        dictionary if there is only one language). A text is ``rejected`` if its margin is below ``min_margin``, as with
        mixed-language and very short texts. Ties go to the more common language. Null texts and texts without letters
        are rejected as ``und`` with score 0, as is every text if the model has no languages.
        """
        dictionaries = dict(self.dictionaries)

        @F.arrow_udf("struct<lang_pred string, score double, rejected boolean>")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codecs = [
                _build_compressor(content)
                for content in [*dictionaries.values(), b""][
                    : max(2, len(dictionaries))
                ]
            ]
            result_type = pa.struct(
                {
                    "lang_pred": pa.string(),
                    "score": pa.float64(),
                    "rejected": pa.bool_(),
                }
            )
            for batch in batches:
                predictions = [
                    _classify(doc, list(dictionaries), codecs, min_margin)
                    for doc in iter_texts(batch)
                ]
                yield pa.array(predictions, result_type)

        return predict_language(text)


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    sample_docs: int = 2000,
    dictionary_words: int = 8192,
    max_languages: int = 512,
) -> LanguageModel:
    """Build a dictionary per language from rows with ``text`` and ``lang``, ignoring rows that are missing either.

    The model is fitted on at most ``sample_docs`` distinct texts per language, sampled by hash. Each dictionary holds
    the top ``dictionary_words`` words by document frequency, with the most frequent last, where matches are cheapest.
    Raises ``ValueError`` if there are more than ``max_languages`` labels, because every task loads all dictionaries.
    """
    docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    docs = docs.withColumn("draw", F.xxhash64("text"))
    doc_counts = docs.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    doc_counts = dict(
        doc_counts.orderBy(F.desc("texts"), "lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not doc_counts:
        return LanguageModel({})

    # Pre-filter to about twice the sample size to bound each language's window partition, which runs in one task.
    doc_count_map = F.create_map(
        *(F.lit(value) for item in doc_counts.items() for value in item)
    )
    sample = (
        docs.filter(
            F.col("draw") / 2.0**64 + 0.5
            <= 2 * sample_docs / doc_count_map[F.col("lang")]
        )
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= sample_docs)
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.hash("word"), "word"
    )
    entries = (
        sample.select(
            "lang",
            F.explode(
                F.arrow_udf(_extract_vocabularies, "array<string>")("text")
            ).alias("word"),
        )
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= dictionary_words)
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")), asc=False)[
                    "word"
                ],
                " ",
            )
        )
    )
    contents = dict(entries.collect())
    return LanguageModel(
        {
            lang: f" {contents[lang]} ".encode()
            for lang in doc_counts
            if lang in contents
        }
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Filter out rows whose ``text`` the model rejects, preserving all columns."""
    return docs.filter(~model.identify(F.col("text"), min_margin)["rejected"])


def _tokenize(text: str) -> list[bytes]:
    return text.casefold().encode().translate(_LETTERS_ONLY_TABLE).split()


def _extract_vocabularies(column: pa.Array) -> pa.Array:
    def extract_vocab(text: str) -> list[str]:
        words = map(bytes.decode, set(_tokenize(text)))
        return list(
            {
                word[i : i + _MAX_ENTRY_LENGTH]
                for word in words
                for i in range(0, len(word), _MAX_ENTRY_LENGTH)
            }
        )

    slices = iter_slices(column, 256)
    return pa.concat_arrays(
        [
            pa.array(map(extract_vocab, iter_texts(part)), pa.list_(pa.string()))
            for part in slices
        ]
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad the dictionary because its last eight bytes are never searched.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\1" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(dictionary),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _classify(
    text: str, languages: list[str], codecs: list, min_margin: float
) -> tuple[str, float, bool]:
    if not languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    normalized = b" ".join([b"", *_tokenize(text), b""])
    chunks = [
        normalized[i : i + _CHUNK_BYTES] + _COMPRESSIBLE_TAIL
        for i in range(0, len(normalized), _CHUNK_BYTES)
    ]
    sizes = [
        sum(max(len(codec.compress(chunk)) - _FRAME_BYTES, 1) for chunk in chunks)
        for codec in codecs
    ]
    best_idx = min(range(len(languages)), key=sizes.__getitem__)
    margin = max(
        0.0, 1 - sizes[best_idx] / min(sizes[:best_idx] + sizes[best_idx + 1 :])
    )
    return languages[best_idx], margin, margin < min_margin
