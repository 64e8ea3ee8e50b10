"""Jobs that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import (
    decontamination,
    embedding_dedup,
    language,
    line_chunks,
    mixing,
    page_diff,
    personal_data,
    secret_scan,
    simhash,
    token_store,
)
from orderpulse.llm.personal_kinds import PII_KINDS
from orderpulse.llm.spans import build_span_report
from orderpulse.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from orderpulse.storage import folders, scratch

SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
MIN_COSINE = 0.98
SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"budget": 1.5, "max_epochs": 2}
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the first vector in its group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = page_diff.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "neighbour_path", "n_shared_lines"
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_model(docs).identify(F.col("text")).alias("verdict")
    return docs.select("doc_id", _is_held_out().alias("held_out"), prediction).select(
        "doc_id", "held_out", "verdict.*"
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_weights_round_robin(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate multi-line passages from the documents, keeping the first occurrence in the corpus."""
    return line_chunks.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited, and which item matches best."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items)


def write_token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and return a manifest of the stored documents."""
    return store_tokens(read_table(spark, data_dir, "documents"), output_dir)


def build_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    findings = personal_data.find_pii(read_table(spark, data_dir, "documents"))
    return build_span_report(
        findings.spans, [kind.name for kind in PII_KINDS if kind.base]
    )


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and other random-looking strings in each document."""
    spans = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(SECRET_VOCABULARY),
    )
    return build_span_report(spans, secret_scan.BASE_RULES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet file or directory from the data directory."""
    return spark.read.parquet(
        f"{folders.escape_glob(str(data_dir).rstrip('/'))}/{name}.parquet"
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the per-language dictionaries on the labelled documents, excluding the holdout set."""
    return language.fit_language_model(docs.filter(~_is_held_out()))


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a token store (to the shared scratch directory by default), read it back and checksum each document."""
    store_dir = output_dir or scratch.create_scratch_folder(docs.sparkSession, "tokens")
    encoder = TextEncoder(resolve_vocabulary_path(TRAINING_VOCABULARY), by_word=True)
    token_store.write_tokens(docs, store_dir, encoder, end_id=END_OF_DOCUMENT)
    stored_tokens = token_store.read_tokens(docs.sparkSession, store_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.expr("crc32(CAST(string(doc_id) AS binary)) % 4 <=> 2")
