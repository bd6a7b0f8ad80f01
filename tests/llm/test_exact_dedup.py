import hashlib
import re

import pytest
from pyspark.sql.functions import lit

from funnelcast.llm import exact_dedup, queries
from funnelcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    tree_merge,
)
from funnelcast.operators.frames import create_small_dataframe
from tests.llm.samples import documents, edge_case_texts, with_colliding_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
)

ROWS = [
    *enumerate(edge_case_texts()),
    *((1000 + i, "the same" + " " * (i % 3)) for i in range(60)),
    *((7, "ab"), (7, "something else"), (None, "a b"), (None, "alone"), (-5, "a b")),
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    normalized_texts = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    ranks = [(-len(text or ""), doc_id is None, doc_id) for doc_id, text in rows]
    results = []
    for (doc_id, _), text, rank in zip(rows, normalized_texts, ranks):
        group = [
            other_rank
            for other_rank, other_text in zip(ranks, normalized_texts)
            if other_text == text
        ]
        best_rank = min(group)
        results.append(
            (
                doc_id,
                best_rank[2],
                len(group),
                rank == best_rank,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    return results


@pytest.mark.parametrize("fan_in, rounds", [(4, 2), (2, 3)])
def test_edge_cases_match_brute_force(spark, fan_in, rounds):
    result_df = find_exact_duplicates(
        with_colliding_columns(documents(spark, ROWS)), fan_in, rounds
    )
    assert_same_rows(result_df, brute_force_dedup(ROWS))


def test_skewed_duplicate_group_matches_brute_force(spark, heavy_routes):
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS)), brute_force_dedup(ROWS)
    )


def test_sample_table_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), queries.EXACT_DEDUP_SQL, data_dir
    )


def test_tree_merge_shuffles_once_per_round_and_keeps_colliding_digests_separate(
    spark, large_inputs
):
    rows = [(b"same digest", i % 2, i, 1) for i in range(100)]
    merged_df = tree_merge(
        create_small_dataframe(
            spark, rows, "digest binary, witness long, best long, copies long"
        ),
        2,
        3,
    )
    assert_same_rows(merged_df.drop("digest"), [(0, 0, 50), (1, 1, 50)])
    assert get_physical_plan(merged_df).count("Exchange") == 1 + 3


def test_raises_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_entry_key",
        lambda: {"digest": lit(b"same"), "witness": lit("same")},
    )
    with pytest.raises(ValueError, match="different texts"):
        find_exact_duplicates(documents(spark, [(1, "one"), (2, "two")]))


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (2, "a  b"),
        (3, None),
        (4, ""),
        (5, "short"),
        (5, "longer"),
        (None, "ab"),
    ]
    df = with_colliding_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "a  b"), (3, None), (5, "longer"), (None, "ab")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
