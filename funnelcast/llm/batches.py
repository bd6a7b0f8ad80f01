"""Helpers for processing Arrow batches in Spark tasks."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from funnelcast.runtime import ship_package

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = 8 * 2**20


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size unless one is already configured.

    Both the JVM and its Python worker hold each batch off-heap, and neither returns that memory to the OS.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(DEFAULT_ARROW_BATCH_BYTES))


def release_arrow_memory() -> None:
    """Return unused Arrow pool memory to the OS, since workers are reused by later stages that do not need it."""
    pa.default_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split an array of non-null texts into consecutive slices of roughly equal byte size.

    No slice exceeds ``batch_bytes`` by more than one text.
    """
    if not len(texts):
        return
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_points = np.linspace(
        0, cumulative_bytes[-1], math.ceil(cumulative_bytes[-1] / batch_bytes) + 1
    )
    for start, stop in pairwise(
        np.unique(np.searchsorted(cumulative_bytes, split_points, side="right"))
    ):
        yield texts[start:stop]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])
