import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelcast.llm import queries, tokenizer
from funnelcast.llm.packing import (
    PackingSettings,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)
from funnelcast.llm.token_counts import count_tokens
from funnelcast.llm.tokenizer import load_encoder, resolve_tokenizer_path
from tests.llm.samples import (
    documents,
    edge_case_texts,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_data_dir, get_physical_plan

ROWS = [
    *enumerate(edge_case_texts()),
    *[(7, "ab")] * 40,
    (7, "another text"),
    (None, "no id"),
    (None, "no id"),
]
SMALL_POOL_SETTINGS = PackingSettings(
    end_id=1, capacity=128, max_slack=2, pool_bytes=100_000
)


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = queries.WORD_TOKENIZER_FILE
) -> list[list[int]]:
    texts, path = [text or "" for text in texts], resolve_tokenizer_path(tokenizer_file)
    if tokenizer_file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_segmenting_batching_and_caching_preserve_token_ids(name, monkeypatch):
    for setting, value in {
        "SEGMENT_CHARS": 7,
        "BATCH_BYTES": 3_000,
        "CALL_BYTES": 500,
        "MEMO_WORDS": 900,
    }.items():
        monkeypatch.setattr(tokenizer, setting, value)
    rng = random.Random(0)
    fragments = [
        *"    \n\t\x0b\x1c\x85\xa0\u2003\u0301▁_.,'7ΣİJß语😀\0",
        "the",
        "Word",
        "'s",
        "<|endoftext|>",
        "</s>",
    ]
    texts = [*edge_case_texts()[:11], *edge_case_texts()[14:]]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)
    ]
    encoder = load_encoder.__wrapped__(resolve_tokenizer_path(name))
    expected = reference_token_ids(texts, name)
    ids, lengths = encoder.encode(pa.array(texts))
    assert encoder.boundary is not None and encoder.lengths(
        pa.array([None, ""])
    ).tolist() == [0, 0]
    assert ids.tolist() == [token for tokens in expected for token in tokens]
    assert (
        lengths.tolist()
        == encoder.lengths(pa.array(texts)).tolist()
        == list(map(len, expected))
    )


def test_edge_case_token_counts_match_reference_without_shuffle(spark):
    counts_df = count_tokens(
        with_colliding_columns(documents(spark, ROWS)),
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in zip(
            ROWS, reference_token_ids([text for _, text in ROWS])
        )
    ]
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("token_lengths(") == 1
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )


def test_subset_sum_solution_is_optimal():
    rng = random.Random(1)
    for _ in range(300):
        length_counts = {
            length: rng.randint(1, 6)
            for length in rng.sample(range(1, 40), rng.randint(0, 4))
        }
        capacity = rng.randint(0, 90)
        selected = solve_subset_sum(length_counts.items(), capacity)
        totals = map(
            sum,
            itertools.product(
                *(
                    range(0, length * count + 1, length)
                    for length, count in length_counts.items()
                )
            ),
        )
        assert selected <= Counter(length_counts)
        assert sum(selected.elements()) == max(
            total for total in totals if total <= capacity
        )


def test_splits_remainders_only_to_stay_within_max_slack():
    sequences = list(plan_sequences([5, 4, 4, 3, 2, 2], 10, 0))
    assert sorted(
        sorted(piece.length for piece in sequence) for sequence in sequences
    ) == [[2, 3, 5], [2, 4, 4]]
    assert len(list(plan_sequences([6] * 50, 10, 4))) == 50
    assert len(list(plan_sequences([6] * 50, 10, 0))) == 30


def test_packed_pieces_reconstruct_every_edge_case_document(spark):
    df = with_colliding_columns(documents(spark, ROWS))
    pieces = pack_documents(
        df, resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), SMALL_POOL_SETTINGS
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id, piece.occurrence])
        reconstructed[piece.doc_id, piece.occurrence] += np.frombuffer(
            piece.token_ids, "<u4"
        ).tolist()
    expected = [
        (doc_id, *ids, 1)
        for (doc_id, _), ids in zip(
            ROWS, reference_token_ids([text for _, text in ROWS])
        )
    ]
    assert Counter(
        (doc_id, *ids) for (doc_id, _), ids in reconstructed.items()
    ) == Counter(expected)
    assert all(
        piece.doc_tokens == len(reconstructed[piece.doc_id, piece.occurrence])
        for piece in pieces
    )
    assert max(get_sequence_lengths(pieces)) == SMALL_POOL_SETTINGS.capacity
    assert_same_rows(
        pack_documents(
            df.repartition(5),
            resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
            SMALL_POOL_SETTINGS,
        ),
        pieces,
    )


def test_packing_uses_single_shuffle(spark, large_inputs):
    pieces_df = pack_documents(
        documents(spark, ROWS),
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        SMALL_POOL_SETTINGS,
    )
    assert get_physical_plan(pieces_df).count("Exchange") == 1


def test_skewed_duplicates_are_distributed_across_pools(spark, heavy_routes):
    settings = PackingSettings(end_id=1, pool_bytes=100)
    df = documents(spark, [(7, "the")] * 100 + [(8, "a")])
    pieces = pack_documents(
        df, resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), settings
    ).collect()
    assert sorted(piece.occurrence for piece in pieces if piece.doc_id == 7) == list(
        range(100)
    )
    assert len(get_sequence_lengths(pieces)) == 5


def test_sample_table_has_exact_token_counts_and_high_packing_efficiency(spark):
    rows = read_sample_rows("documents")
    data_dir = get_data_dir("sf0.01")
    tokens_by_doc = {
        row["doc_id"]: [*tokens, 1]
        for row, tokens in zip(rows, reference_token_ids([row["text"] for row in rows]))
    }
    counts_df = queries.token_counts(spark, data_dir).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df,
        [(doc_id, len(tokens) - 1) for doc_id, tokens in tokens_by_doc.items()],
    )
    pieces = queries.packing(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    assert (
        sum(get_sequence_lengths(pieces))
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 2048 * len(get_sequence_lengths(pieces))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    assert (
        count_tokens(empty_df, path).collect()
        == pack_documents(empty_df, path, SMALL_POOL_SETTINGS).collect()
        == []
    )
