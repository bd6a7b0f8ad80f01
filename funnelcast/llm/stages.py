"""Materialized stages of a corpus job, versioned by its input files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelcast.sources.steps import write_once


def compute_input_version(df: DataFrame) -> str:
    """Return a version string based on the path, size and modification time of each file with rows in ``df``.

    No data columns are read.
    """
    file_hashes = df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    )
    (combined_hash,) = (
        file_hashes.distinct().toDF("stamp").selectExpr("bit_xor(stamp)").first()
    )
    return f"input-{(combined_hash or 0) % 2**64:016x}"


def materialize_if_missing(
    spark: SparkSession, output_dir: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of the completed Parquet table in ``output_dir``, computing and writing it only if missing."""
    return write_once(spark, output_dir, lambda path: compute().write.parquet(path))
