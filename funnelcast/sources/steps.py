"""Step-level checkpointing, so that a restarted job skips the steps it already completed."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from funnelcast.sources import files

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_FINISHED"


def fingerprint_files(spark: SparkSession, *paths: str) -> int:
    """Return a 64-bit hash of each data file's path, size and modification time, without opening the files."""
    fingerprint_df = spark.read.load(list(paths), "binaryFile").selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return (fingerprint_df.first()[0] or 0) % 2**64


def write_once(
    spark: SparkSession, step_dir: str, write_fn: Callable[[str], None]
) -> str:
    """Return the path of the completed attempt in ``step_dir``, calling ``write_fn`` on a new path if there is none.

    Each attempt has its own subdirectory, so an interrupted attempt is neither read nor deleted.
    """
    for attempt in files.children(spark, step_dir):
        if files.exists(spark, f"{step_dir}/{attempt}/{COMPLETION_MARKER}"):
            log.info("taking the finished step in %s", step_dir)
            return f"{step_dir}/{attempt}"
    path = f"{step_dir}/{uuid.uuid4().hex}"
    write_fn(path)
    files.write_bytes(spark, f"{path}/{COMPLETION_MARKER}", b"")
    return path
