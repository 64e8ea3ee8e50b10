"""Convert raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage processes the full output of the previous stage. Results are materialized as Parquet, so losing an
executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderpulse.llm import decontamination, jobs, language, mixing, simhash
from orderpulse.storage import scratch


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently identified as one of the corpus languages."""
    return language.drop_unidentified(docs, jobs.train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, **jobs.SIMHASH_OPTIONS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mixing.apply_mix(
        docs,
        mixing.assign_weights_round_robin(docs, jobs.SOURCE_WEIGHTS),
        **jobs.MIX_OPTIONS,
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token store and return a manifest of each document's position, length and checksum."""
    return jobs.store_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token store to ``output_dir`` or the shared scratch folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (last_name, last_stage) = STAGES
    for name, stage in preprocessing_stages:
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    return scratch.materialize(last_stage(spark, docs, sf_dir, output_dir), last_name)


def main() -> None:
    """Run the pipeline, write the manifest alongside the token store, and clean up the scratch folders."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token store")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("orderpulse corpus pipeline").getOrCreate()
    try:
        run(spark, args.data_dir, args.output_dir).write.parquet(
            f"{args.output_dir}/documents"
        )
    finally:
        scratch.cleanup_scratch_folders(spark)


if __name__ == "__main__":
    main()
