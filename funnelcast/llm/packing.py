"""Pack documents into training sequences with the minimum bin slack heuristic.

Documents are hash-partitioned by id into pools of a few megabytes, which also mixes the sources, and
each pool is tokenized and packed within one task. A document first fills as many whole sequences as it
can. The remainders are then packed one sequence at a time: take the longest remaining piece, then add
the multiset of lengths that best fills the rest, found by subset-sum dynamic programming on a bitset
(Gupta and Ho, 1999; Fleszar and Hindi, 2002).
"""

import math
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, row_number, xxhash64

from funnelcast.llm.batches import lengths_to_offsets, prepare_text_workers
from funnelcast.llm.documents import to_valid_utf8, text_or_empty
from funnelcast.llm.tokenizer import load_encoder
from funnelcast.operators.ranking import add_row_index_per_key
from funnelcast.operators.skew import apply_with_skew_split
from funnelcast.runtime import get_shuffle_partitions

PIECE_SCHEMA = (
    "doc_id long, occurrence long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)

# Number of low bits of a sequence id that hold its index within the pool; the high bits hold the pool id.
SEQUENCE_BITS = 32

POOLS_PER_TASK = 32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    ``max_slack`` is the maximum padding allowed to keep remainders whole; beyond it, one is split to fill the gap.
    """

    end_id: int
    capacity: int = 2048
    max_slack: int = 16
    pool_bytes: int = 4_000_000


class Piece(NamedTuple):
    """A contiguous token span of the document at index ``row`` in its pool."""

    row: int
    start: int
    length: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Choose from (length, count) pairs the multiset of lengths with the largest sum not exceeding ``capacity``.

    Bit S of ``reachable`` is set if some subset of the bundles seen so far sums to S. Counts are split into
    bundles of 1, 2, 4 and so on, and ties are broken in favor of earlier lengths.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        bundle_size = 1
        while count:
            bundle_size = min(bundle_size, count)
            steps.append((reachable, length, bundle_size))
            reachable |= (reachable << length * bundle_size) & capacity_mask
            count = count - bundle_size
            bundle_size = 2 * bundle_size
        if reachable >> capacity:
            break
    remaining = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, bundle_size in reversed(steps):
        if not (prev_reachable >> remaining) & 1:
            selected[length] += bundle_size
            remaining -= length * bundle_size
    return selected


class _PendingPieces:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self.lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._pieces[length].pop()

    def fitting(self, free_space: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) pairs that fit in ``free_space``, longest first to save short pieces for later.

        Each length is followed by its complement, if available, so that most searches end after a few steps.
        """
        for length in reversed(self.lengths[: bisect_right(self.lengths, free_space)]):
            complement = free_space - length
            if length >= complement or not self._pieces[complement]:
                yield length, len(self._pieces[length])
            if length > complement and self._pieces[complement]:
                yield complement, len(self._pieces[complement])


def plan_sequences(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, given the document lengths. Only the last may exceed ``max_slack`` padding."""
    pending = _PendingPieces()
    for row, length in enumerate(lengths):
        remainder_start = length - length % capacity
        yield from (
            [Piece(row, start, capacity)]
            for start in range(0, remainder_start, capacity)
        )
        if remainder_start < length:
            pending.add(Piece(row, remainder_start, length - remainder_start))
    while pending.lengths:
        sequence = [pending.take(pending.lengths[-1])]
        free_space = capacity - sequence[0].length
        sequence += [
            pending.take(length)
            for length in solve_subset_sum(
                pending.fitting(free_space), free_space
            ).elements()
        ]
        slack = capacity - sum(piece.length for piece in sequence)
        if slack > max_slack and pending.lengths:
            row, start, length = pending.take(pending.lengths[-1])
            sequence.append(Piece(row, start, slack))
            pending.add(Piece(row, start + slack, length - slack))
        yield sequence


def pack_documents(
    documents: DataFrame, tokenizer_path: str, settings: PackingSettings
) -> DataFrame:
    """Pack the ``text`` of every row, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and ``token_ids`` as little-endian unsigned 32-bit
    integers. Every token belongs to exactly one piece. Sequence ids are unique but not consecutive, and the
    result does not depend on how the input is partitioned.

    A null or empty text is encoded as just ``end_id``, and a long text spans several sequences. Rows with the
    same id (including null) are all packed and distinguished by a zero-based ``occurrence``. Malformed UTF-8
    is encoded as U+FFFD. Other columns are ignored, and empty input produces empty output.
    """
    prepare_text_workers(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    (total_bytes,) = documents.agg(F.sum(octet_length(text_or_empty()) + 1)).first()
    num_pools = math.ceil((total_bytes or 1) / settings.pool_bytes)
    num_tasks = min(
        num_pools,
        max(
            get_shuffle_partitions(documents.sparkSession), num_pools // POOLS_PER_TASK
        ),
    )

    def assign_pools(df: DataFrame, *keys: str) -> DataFrame:
        return df.withColumn(
            "pool", pmod(xxhash64(*keys), num_pools).cast("int")
        ).repartitionById(num_tasks, "pool")

    def partition_unskewed(df: DataFrame) -> DataFrame:
        occurrence = (
            row_number().over(Window.partitionBy("pool", "doc_id").orderBy("text")) - 1
        )
        return assign_pools(df, "doc_id").withColumn(
            "occurrence", occurrence.cast("long")
        )

    def partition_skewed(df: DataFrame) -> DataFrame:
        return assign_pools(
            add_row_index_per_key(df, "doc_id", ["text"], "occurrence"),
            "doc_id",
            "occurrence",
        )

    def pack_pool(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        (rows,) = (
            rows.sort_by([("doc_id", "ascending"), ("occurrence", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        return _pack_pool(
            rows, key[0].as_py() << SEQUENCE_BITS, tokenizer_path, settings
        )

    return (
        apply_with_skew_split(texts, ["doc_id"], partition_unskewed, partition_skewed)
        .groupBy("pool")
        .applyInArrow(pack_pool, PIECE_SCHEMA)
    )


def _pack_pool(
    batch: pa.RecordBatch,
    first_sequence_id: int,
    tokenizer_path: str,
    settings: PackingSettings,
) -> pa.Table:
    token_ids, doc_lengths = load_encoder(tokenizer_path).encode(batch["text"])
    token_ids = np.insert(token_ids, np.cumsum(doc_lengths), settings.end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = doc_lengths + 1
    sequences = list(
        plan_sequences(doc_lengths.tolist(), settings.capacity, settings.max_slack)
    )
    piece_counts = [len(sequence) for sequence in sequences]
    row, start, length = np.array(
        [piece for sequence in sequences for piece in sequence], np.int64
    ).T
    piece_offsets = lengths_to_offsets(length)
    source_offsets = lengths_to_offsets(doc_lengths)[row] + start
    data_buffer = pa.py_buffer(
        np.concatenate(
            [token_ids[pos : pos + count] for pos, count in zip(source_offsets, length)]
        )
    )
    offsets_buffer = pa.py_buffer((token_ids.itemsize * piece_offsets).astype(np.int32))
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(row),
            "occurrence": batch["occurrence"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[row],
            "sequence_id": first_sequence_id
            + np.repeat(np.arange(len(sequences)), piece_counts),
            "offset": piece_offsets[:-1]
            - np.repeat(
                piece_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
            ),
            "token_ids": pa.Array.from_buffers(
                pa.binary(), len(row), [None, offsets_buffer, data_buffer]
            ),
        }
    )
