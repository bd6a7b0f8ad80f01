"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the schema:
the filters drop rows, and source mixing emits a row, with the same id, once per time it is sampled.
Handling of nulls, blank texts and duplicate rows is documented on the function each stage calls.
Every stage accepts an empty DataFrame.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelcast.llm.exact_dedup import drop_exact_duplicates
from funnelcast.llm.language_id import drop_unidentified, fit_language_model
from funnelcast.llm.mixing import assign_round_robin_weights, mix_documents
from funnelcast.llm.packing import pack_documents
from funnelcast.llm.queries import (
    PACKING_SETTINGS,
    SOURCE_WEIGHTS,
    WORD_TOKENIZER_FILE,
    with_checksums,
)
from funnelcast.llm.sequences import training_sequences
from funnelcast.llm.simhash import drop_near_duplicates
from funnelcast.llm.stages import compute_input_version, materialize_if_missing
from funnelcast.llm.tokenizer import resolve_tokenizer_path
from funnelcast.runtime import build_session, new_work_dir
from funnelcast.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on ``lang``, drop texts that match no language, and impute missing ``lang`` values."""
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, and keep one row per id."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so word counts match the source weights; drop documents with no words."""
    return mix_documents(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into pieces packed into 2048-token sequences; ``occurrence`` distinguishes repeats."""
    return with_checksums(
        pack_documents(
            docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), PACKING_SETTINGS
        )
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to the shared work directory."""
    return run_with_checkpoints(spark, sf_dir, new_work_dir(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run all stages with checkpoints in ``folder``, skipping those already completed for the same input.

    Changing settings does not invalidate checkpoints, so use a new folder when they change.
    """
    docs = read_table(spark, sf_dir, "documents")
    version = compute_input_version(docs)
    for name, stage in STAGES:
        docs = spark.read.parquet(
            materialize_if_missing(
                spark, f"{folder}/{version}/{name}", partial(stage, spark, docs, sf_dir)
            )
        )
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, write the padded training sequences and print their path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="folder for each stage's result and the sequences; reuse it to continue a run",
    )
    options = parser.parse_args(arguments)
    spark = build_session()
    pieces_df = run_with_checkpoints(spark, options.tables, f"{options.output}/stages")
    build_sequences = partial(training_sequences, pieces_df, PACKING_SETTINGS.capacity)
    print(
        materialize_if_missing(
            spark,
            f"{options.output}/sequences/{compute_input_version(pieces_df)}",
            build_sequences,
        )
    )


if __name__ == "__main__":
    main()
