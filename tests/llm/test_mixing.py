import itertools
import re
from collections import Counter

import numpy as np
import pytest

from funnelcast.llm import mixing, queries
from funnelcast.llm.mixing import (
    LANDING_UNITS,
    MixSettings,
    assign_round_robin_weights,
    run_flight_phase,
    run_landing_phase,
    mix_documents,
    plan_mix,
)
from funnelcast.operators.frames import create_small_dataframe
from tests.llm.samples import (
    documents,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_data_dir

SOURCE_DOC_COUNTS = {"web": 2000, "Zines": 300, "é": 4, "books": 60, "": 200, None: 150}
ROWS = [
    (10_000 * source_index + i, "word " * (i * 37 % 90 + 1), "en", source)
    for source_index, (source, count) in enumerate(SOURCE_DOC_COUNTS.items())
    for i in range(count)
] + [
    (-1, None, "en", "web"),
    (-2, " \n", "en", "blank"),
    (None, random_text(20_000, 1), "en", "web"),
]
SMALL_BLOCK_SETTINGS = MixSettings(block_rows=64)


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        {source: 1 + i % 3 for i, source in enumerate(sorted_sources)},
        {},
        sum(sizes.values()),
    )
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 3 * sizes[name]
    ]:
        for source in capped:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_balanced(plan: list, rows: list[tuple], tolerance: float) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += words(text)
    targets = reference_targets(sizes)
    expected = [
        (doc_id, words(text), sizes[source], float(targets[source]))
        for doc_id, text, _, source in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan], expected
    )
    for row in plan:
        sampled_sizes[row.source] += row.taken
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 6, 60) ** 3
    probs = rng.uniform(0.05, 0.95, 60)
    sizes[:2] = 400, 5000
    trials = np.array([run_flight_phase(probs, sizes, rng) for _ in range(2000)])
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert np.allclose(trials.sum(axis=1), probs.sum()) and np.allclose(
        trials @ sizes, probs @ sizes
    )
    assert np.abs(trials.mean(axis=0) - probs).max() < 0.04


def test_very_long_document_is_resolved_before_landing_phase():
    rng = np.random.default_rng(1)
    sizes = np.append(20_000, rng.lognormal(5.5, 1, 500).astype(int) + 1)
    for _ in range(50):
        selected = run_landing_phase(
            run_flight_phase(np.full(501, 0.5), sizes, rng), sizes
        )
        assert (
            selected @ sizes == pytest.approx(sizes.sum() / 2, rel=0.001)
            and abs(selected.sum() - 250.5) < 3
        )


def test_multilevel_plan_balances_words_and_documents_deterministically(spark):
    df = with_colliding_columns(documents(spark, ROWS))
    weights_df = assign_round_robin_weights(df, (1, 2, 3))
    plan = plan_mix(df, weights_df, SMALL_BLOCK_SETTINGS).collect()
    # The tolerance is loose because one document is as long as most of its source's target and cannot be split.
    assert_balanced(plan, ROWS, 0.4)
    zine_rows = [row for row in plan if row.source == "Zines"]
    sampling_rate = zine_rows[0].target / zine_rows[0].source_size
    assert (
        abs(sum(row.copies for row in zine_rows) - sampling_rate * len(zine_rows)) < 2
    )
    assert abs(sum(row.taken for row in zine_rows) - zine_rows[0].target) < 2
    assert_same_rows(
        plan_mix(df.repartition(7), weights_df, SMALL_BLOCK_SETTINGS), plan
    )


def test_skewed_sources_meet_targets(spark, heavy_routes):
    df = documents(spark, ROWS[:-1])
    assert_balanced(
        plan_mix(
            df, assign_round_robin_weights(df, (1, 2, 3)), SMALL_BLOCK_SETTINGS
        ).collect(),
        ROWS[:-1],
        0.001,
    )


def test_sample_table_meets_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_balanced(
        queries.source_mixing(spark, get_data_dir("sf0.01")).collect(), rows, 0.01
    )


def test_mix_upsamples_rows_with_all_columns(spark):
    rows = [
        (1, "a b", "en", None),
        (1, "a b", "en", None),
        (None, "c", "en", None),
        (2, "d " * 5, "en", "unweighted"),
    ]
    df = with_colliding_columns(documents(spark, [*rows, (3, None, "en", None)]))
    mixed_df = mix_documents(
        df, create_small_dataframe(spark, [(None, 1)], "source string, weight int")
    )
    assert mixed_df.columns == df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text"), [(1, "a b")] * 4 + [(None, "c")] * 2
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        plan_mix(empty_df, assign_round_robin_weights(empty_df, (1, 2, 3))).collect()
        == []
    )


def test_landing_phase_finds_optimal_rounding():
    def compute_imbalance(rounded, probs, sizes):
        return np.hypot(
            (rounded - probs) @ sizes / sizes.mean(),
            mixing.DOCUMENT_COST * (rounded - probs).sum(),
        )

    for rng in map(np.random.default_rng, range(20)):
        problem = np.append(rng.random(8), [0, 1]), rng.integers(1, 500, 10)
        roundings = (
            np.array([*bits, 0, 1]) for bits in itertools.product((0, 1), repeat=8)
        )
        min_imbalance = min(
            compute_imbalance(rounding, *problem) for rounding in roundings
        )
        assert compute_imbalance(
            run_landing_phase(*problem), *problem
        ) == pytest.approx(min_imbalance)
