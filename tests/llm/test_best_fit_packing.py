import itertools
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from funnelcast.llm import queries
from funnelcast.llm.best_fit_packing import BestFitSettings, pack_best_fit
from funnelcast.llm.linear_grouping import (
    best_fit_decreasing,
    bin_count_lower_bound,
    plan_bins,
    plan_bins_with_refinement,
    group_by_rounded_size,
)
from funnelcast.llm.sequences import training_sequences
from funnelcast.llm.tokenizer import load_encoder, resolve_tokenizer_path
from tests.llm.samples import (
    documents,
    edge_case_texts,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import get_data_dir, get_physical_plan, settings


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


def reference_pieces(
    tokenizer_path: str, texts: list[str | None], capacity: int
) -> list[list[list[int]]]:
    pieces_per_text = []
    for encoded in Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    ):
        ids = [*encoded.ids, 2]
        pieces_per_text.append(
            [
                ids[max(0, end - capacity) : end]
                for end in reversed(range(len(ids), 0, -capacity))
            ]
        )
    return pieces_per_text


def count_sequences(pieces: list, capacity: int) -> int:
    """Count the sequences, asserting that their IDs are consecutive and their pieces are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= capacity - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_bins(patterns: list, counts: dict[int, int], capacity: int) -> int:
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            0
            <= pattern.free
            == capacity - sum(length * copies for length, copies in pattern.runs)
            < capacity
        )
        for length, copies in pattern.runs:
            packed_counts[length] += copies * pattern.bins
    assert packed_counts == Counter(counts)
    return sum(pattern.bins for pattern in patterns)


@cache
def fewest_bins(lengths: tuple[int, ...], capacity: int) -> int:
    other_indices = range(1, len(lengths))
    subsets = (
        set(subset)
        for size in range(len(lengths))
        for subset in itertools.combinations(other_indices, size)
    )
    feasible_subsets = (
        subset
        for subset in subsets
        if lengths[0] + sum(lengths[i] for i in subset) <= capacity
    )
    subproblems = (
        tuple(lengths[i] for i in other_indices if i not in subset)
        for subset in feasible_subsets
    )
    return min(
        (1 + fewest_bins(remaining, capacity) for remaining in subproblems), default=0
    )


def test_linear_grouping_uses_equal_sized_groups_and_rounds_up():
    groups = group_by_rounded_size({9: 1, 8: 4, 6: 7, 5: 3}, 5)
    expected = {
        9: [[9, 1], [8, 2]],
        8: [[8, 2], [6, 1]],
        6: [[6, 3], [6, 3]],
        5: [[5, 3]],
    }
    assert {size: list(items) for size, items in groups.items()} == expected


def test_bulk_best_fit_matches_per_item_best_fit():
    for seed in range(100):
        lengths, free_space = random.Random(seed).choices(range(1, 31), k=3 * seed), []
        for length in sorted(lengths, reverse=True):
            free_space = sorted([*free_space, 30])
            free_space[
                next(i for i, space in enumerate(free_space) if space >= length)
            ] -= length
        patterns = best_fit_decreasing([], Counter(lengths), 30)
        assert [
            pattern.free for pattern in patterns for _ in range(pattern.bins)
        ] == sorted(space for space in free_space if space < 30)


@pytest.mark.parametrize("groups", [3, 256])
def test_small_plans_are_within_one_bin_of_optimal(groups):
    for seed in range(60):
        lengths = sorted(random.Random(seed).choices(range(1, 41), k=seed % 11))
        num_bins = count_bins(
            plan_bins(Counter(lengths), 40, 0.2, groups), Counter(lengths), 40
        )
        assert num_bins <= fewest_bins(tuple(lengths), 40) + 1


def test_configuration_plan_outperforms_best_fit_at_scale():
    counts = {
        length: weight * 10**12
        for length, weight in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert count_bins(best_fit_decreasing([], counts, 100), counts, 100) == 11 * 10**12
    assert count_bins(plan_bins(counts, 100, 0.2, 5), counts, 100) <= 9 * 10**12 + 1


@pytest.mark.parametrize("capacity", [40, 41])
def test_lower_bound_is_between_volume_bound_and_optimum(capacity):
    for seed in range(100):
        lengths = sorted(
            random.Random(seed).choices(range(1, capacity + 1), k=seed % 11)
        )
        bound = bin_count_lower_bound(Counter(lengths), capacity)
        assert sum(lengths) / capacity <= bound <= fewest_bins(tuple(lengths), capacity)
    assert bin_count_lower_bound({30: 8, 20: 4}, capacity) == 10


def test_refinement_closes_optimality_gap_for_lengths_near_one_third_capacity():
    lengths = np.random.default_rng(0).normal(83, 15, 200_000).clip(1, 256).astype(int)
    counts = Counter(lengths.tolist())
    volume_bound = lengths.sum() / 256
    plans = (
        best_fit_decreasing([], counts, 256),
        plan_bins(counts, 256, 1 / 3, 256),
        plan_bins_with_refinement(counts, 256, 1 / 3, 256),
    )
    *unrefined, refined = (count_bins(plan, counts, 256) for plan in plans)
    assert refined < 1.002 * volume_bound and min(unrefined) > 1.03 * volume_bound


def test_deduplicated_word_encoding_matches_full_text_encoding(path):
    # Build synthetic strings from fragments that could make splitting at word boundaries unsafe.
    fragments = [*" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u3000a.!'s1_é×语\u0301😀"]
    fragments += ["  ", "\n\n", "the", "'ll", "<|endoftext|>"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    expected = [sum(pieces, [])[:-1] for pieces in reference_pieces(path, texts, 1024)]
    for batch in (slice(None), slice(0, 1), slice(0, 0)):
        ids, lengths = load_encoder(path).encode(pa.array(texts)[batch])
        assert ids.tolist() == list(itertools.chain.from_iterable(expected[batch]))
        assert lengths.tolist() == list(map(len, expected[batch]))


def test_edge_case_rows_are_split_only_if_oversized_and_all_pieces_are_packed(
    spark, path, heavy_routes
):
    texts = [
        *edge_case_texts(),
        *("x" + " the" * (num_tokens - 2) for num_tokens in (63, 64, 65, 128)),
    ]
    rows = [
        *enumerate(texts),
        *[(7, "the same row")] * 50,
        (None, "no id"),
        (None, "no id either"),
    ]
    df = with_colliding_columns(documents(spark, rows)).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        packed = pack_best_fit(
            df, path, BestFitSettings(end_id=2, capacity=64, groups=8)
        )
    pieces = packed.orderBy("piece").collect()
    actual = defaultdict(list)
    for piece in pieces:
        doc_pieces = actual[piece.doc_id, piece.row_id]
        assert (piece.piece, piece.start, 4 * piece.length) == (
            len(doc_pieces),
            sum(map(len, doc_pieces)),
            len(piece.token_ids),
        )
        doc_pieces.append(np.frombuffer(piece.token_ids, "<u4").tolist())
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_pieces(path, [text for _, text in rows], 64),
    )
    assert sorted(
        repr((key[0], doc_pieces)) for key, doc_pieces in actual.items()
    ) == sorted(map(repr, expected))
    assert training_sequences(packed, 64).count() == count_sequences(pieces, 64)


def test_sample_corpus_packs_near_optimally_without_shuffling_tokens(spark, path):
    rows = read_sample_rows("documents")
    packed = queries.best_fit_packing(spark, get_data_dir("sf0.01"))
    assert "Exchange hash" not in get_physical_plan(packed)
    pieces = packed.collect()
    expected = [
        (
            row["doc_id"],
            piece_index,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for row, doc_pieces in zip(
            rows, reference_pieces(path, [row["text"] for row in rows], 1024)
        )
        for piece_index, ids in enumerate(doc_pieces)
    ]
    assert sorted(
        (piece.doc_id, piece.piece, piece.length, piece.ids_crc32) for piece in pieces
    ) == sorted(expected)
    assert (
        count_sequences(pieces, 1024)
        < 1.005 * sum(piece.length for piece in pieces) / 1024
    )


def test_empty_input_returns_no_pieces(spark, path):
    assert (
        pack_best_fit(documents(spark, []), path, queries.BEST_FIT_SETTINGS).collect()
        == []
    )
