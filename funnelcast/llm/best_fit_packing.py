"""Bin-pack documents into as few training sequences as possible, splitting only those that exceed one sequence.

Texts are tokenized once and the resulting pieces are checkpointed and not moved afterwards. A single packing
plan is computed for the whole corpus from the histogram of piece lengths (see ``linear_grouping``). Each piece
is then assigned a position in the plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    monotonically_increasing_id,
)

from funnelcast.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    prepare_text_workers,
    release_arrow_memory,
)
from funnelcast.llm.documents import to_valid_utf8
from funnelcast.llm.linear_grouping import Pattern, plan_bins_with_refinement
from funnelcast.llm.tokenizer import load_encoder
from funnelcast.operators.frames import create_small_dataframe
from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import checkpoint, checkpoint_to_parquet

RANKED_PIECE_SCHEMA = "doc_id long, row_id long, piece int, start long, length long, token_ids binary, task long, rank long"
PLACEMENT_SCHEMA = "length long, first_rank long, pieces long, copies long, first_sequence long, first_offset long"

# Bytes of input text per output batch. Kept small so that workers can reuse the same buffers.
SLICE_BYTES = 2**19


@dataclass(frozen=True)
class BestFitSettings:
    """Packing settings. Pieces above ``large_share`` of capacity are rounded to ``groups`` sizes before refinement."""

    end_id: int
    capacity: int = 1024
    large_share: float = 1 / 3
    groups: int = 256

    def __post_init__(self):
        if min(self.capacity, self.large_share, self.groups) <= 0:
            raise ValueError("capacity, large_share and groups must be positive")


def pack_best_fit(
    documents_df: DataFrame, tokenizer_path: str, settings: BestFitSettings
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id`` and pack into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full length.
    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` and ``length`` within the document,
    contiguous zero-based ``sequence_id``, ``offset`` within that sequence, ``token_ids`` as little-endian uint32
    values, and their checksum ``ids_crc32``. Pieces of equal length are placed in input order; the number of
    sequences does not depend on that order.

    A null or empty text encodes to just ``end_id``, and long texts are never truncated. Rows with duplicate or
    null ids are all packed and are distinguished by ``row_id``. Malformed UTF-8 is encoded as U+FFFD. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = documents_df.sparkSession
    prepare_text_workers(spark)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(settings.capacity + 1, np.int64)
        for batch in batches:
            for texts in slice_by_bytes(batch["text"], SLICE_BYTES):
                batch_slice = batch[: len(texts)]
                batch = batch[len(texts) :]
                yield _add_piece_ranks(
                    _pieces(batch_slice, tokenizer_path, settings), running_counts
                )
        release_arrow_memory()

    row_id = monotonically_increasing_id().alias("row_id")
    texts_df = documents_df.select(
        col("doc_id").cast("long"), row_id, to_valid_utf8("text").alias("text")
    )
    pieces_df = checkpoint_to_parquet(
        texts_df.mapInArrow(tokenize_and_split, RANKED_PIECE_SCHEMA).withColumn(
            "ids_crc32", crc32("token_ids")
        ),
        "pieces",
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    counts_df = checkpoint(
        pieces_df.groupBy("task", "length")
        .count()
        .withColumn("earlier", cumulative_count - col("count"))
    )
    length_histogram = dict(counts_df.groupBy("length").agg(F.sum("count")).collect())
    # The plan size is bounded by the settings, regardless of corpus size.
    patterns = plan_bins_with_refinement(
        length_histogram, settings.capacity, settings.large_share, settings.groups
    )
    placements_df = broadcast(
        create_small_dataframe(
            spark, list(_iter_placements(patterns)), PLACEMENT_SCHEMA
        )
    )
    return (
        size_aware_join(pieces_df, counts_df.drop("count"), ["task", "length"], "inner")
        .join(placements_df, "length")
        .withColumn("nth", expr("earlier + rank - first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .withColumn("sequence_id", expr("first_sequence + nth div copies"))
        .withColumn("offset", expr("first_offset + nth % copies * length"))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "sequence_id",
            "offset",
            "row_id",
            "token_ids",
            "ids_crc32",
        )
    )


def _pieces(
    batch: pa.RecordBatch, tokenizer_path: str, settings: BestFitSettings
) -> pa.RecordBatch:
    token_ids, token_counts = load_encoder(tokenizer_path).encode(
        batch["text"], keep_buffers=True
    )
    token_ids = np.insert(token_ids, np.cumsum(token_counts), settings.end_id).astype(
        "<u4", copy=False
    )
    piece_counts = token_counts // settings.capacity + 1
    row_indices = np.repeat(np.arange(len(batch)), piece_counts)
    piece_indices = (
        np.arange(len(row_indices)) - lengths_to_offsets(piece_counts)[row_indices]
    )
    lengths = np.where(
        piece_indices == 0,
        token_counts[row_indices] % settings.capacity + 1,
        settings.capacity,
    )
    token_offsets = lengths_to_offsets(lengths)
    byte_offsets = pa.py_buffer((token_ids.itemsize * token_offsets).astype(np.int32))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "row_id": batch["row_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": token_offsets[:-1]
            - lengths_to_offsets(token_counts + 1)[row_indices],
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.binary(),
                len(row_indices),
                [None, byte_offsets, pa.py_buffer(token_ids)],
            ),
        }
    )


def _add_piece_ranks(
    pieces: pa.RecordBatch, running_counts: np.ndarray
) -> pa.RecordBatch:
    """Add the partition id as ``task`` and each piece's ``rank`` among same-length pieces in that partition.

    ``running_counts`` holds the number of pieces seen per length and is updated in place.
    """
    lengths = pieces["length"].to_numpy()
    batch_counts = np.bincount(lengths, minlength=len(running_counts))
    ranks = (
        np.argsort(np.argsort(lengths, kind="stable"))
        - lengths_to_offsets(batch_counts)[lengths]
        + running_counts[lengths]
    )
    running_counts += batch_counts
    partition_ids = np.full(len(lengths), TaskContext.get().partitionId())
    return pieces.append_column("task", pa.array(partition_ids)).append_column(
        "rank", pa.array(ranks)
    )


def _iter_placements(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``PLACEMENT_SCHEMA`` rows, each mapping a rank range to consecutive sequences, ``copies`` per sequence."""
    placed_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            yield length, placed_counts[
                length
            ], copies * pattern.bins, copies, sequence_id, offset
            placed_counts[length] += copies * pattern.bins
            offset += copies * length
        sequence_id += pattern.bins
