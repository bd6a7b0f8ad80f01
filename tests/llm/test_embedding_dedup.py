import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from funnelcast.llm import embedding_dedup, queries
from funnelcast.llm.embedding_dedup import (
    RangeJoinSettings,
    assign_cells,
    choose_pivots,
    find_similar_vectors,
)
from funnelcast.operators.frames import create_small_dataframe
from tests.llm.samples import (
    brute_force_component_ids,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_data_dir

SCHEMA = "vec_id long, embedding array<float>, label int"
SMALL_CELL_SETTINGS = RangeJoinSettings(cell_rows=20, tile_rows=25)


def edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(400, 4)) * rng.uniform(0.01, 100, size=(400, 1))
    clustered = 1 + 0.12 * rng.normal(size=(150, 4))
    vectors = [
        (vector.tolist(), i % 5 // 4)
        for i, vector in enumerate(np.float32([*scattered, *clustered]))
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    vectors += (
        [(vector, 0) for vector in invalid * 2]
        + [([1.0, 2.0, 3.0, 4.0], 0)] * 40
        + [([1.0, 1.0], None)] * 2
    )
    # The first two have a cosine similarity of exactly 49/50, which is the threshold.
    vectors += [
        ([7.0, 1.0, 0.0], 0),
        ([7.0, 0.0, 1.0], 0),
        ([2.0, 0.0], 0),
        ([2.0, -0.0], 0),
        ([2.0**120, 1.0], 0),
    ]
    rows = [(1000 - i, *vector) for i, vector in enumerate(vectors)]
    return [*rows, rows[3], (None, *rows[4][1:])]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    def is_valid(vector, label):
        return (
            label is not None
            and any(vector or ())
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    valid = [is_valid(*row[1:]) for row in rows]

    def is_similar(i, j):
        (_, x, x_label), (_, y, y_label) = rows[i], rows[j]
        if (
            i == j
            or not (valid[i] and valid[j])
            or x_label != y_label
            or len(x) != len(y)
        ):
            return False
        return (
            math.sumprod(x, y) / math.sqrt(math.sumprod(x, x) * math.sumprod(y, y))
            >= 0.98
        )

    component_ids = brute_force_component_ids([row[0] for row in rows], is_similar)
    return [
        (
            row[0],
            sum(is_similar(i, j) for j in range(len(rows))),
            component_ids[i],
            row[0] == component_ids[i],
        )
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("settings", [RangeJoinSettings(), SMALL_CELL_SETTINGS])
def test_edge_cases_match_brute_force(spark, settings):
    rows = edge_case_vectors()
    df = with_colliding_columns(create_small_dataframe(spark, rows, SCHEMA))
    assert_same_rows(find_similar_vectors(df, settings), brute_force_dedup(rows))


def test_skewed_labels_and_duplicates_match_brute_force(
    spark, heavy_routes, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", 40)
    rows = edge_case_vectors()[380:]
    assert_same_rows(
        find_similar_vectors(
            create_small_dataframe(spark, rows, SCHEMA), SMALL_CELL_SETTINGS
        ),
        brute_force_dedup(rows),
    )


def test_sample_table_matches_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows("embeddings")
    ]
    assert_same_rows(
        queries.embedding_dedup(spark, get_data_dir("sf0.01")), brute_force_dedup(rows)
    )


def test_similar_pairs_share_exactly_one_cell_with_low_replication():
    points = np.random.default_rng(1).normal(size=(1500, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    home_cell, replicas = assign_cells(
        points, np.vstack([points[:40], points[:1]]), 0.2
    )
    i, j = np.nonzero(points @ points.T >= 0.98)
    assert (
        (home_cell[i] == home_cell[j]) * 1
        + replicas[i, home_cell[j]]
        + replicas[j, home_cell[i]]
        == 1
    ).all()
    assert replicas.sum(axis=1).mean() < 2


def test_prunes_most_pairs_per_label_when_labels_are_well_separated(spark):
    rng = np.random.default_rng(2)
    num_labels = 8
    label_size = 15_000
    shapes = (
        (num_labels, 1, 1, 16),
        (num_labels, 30, 1, 16),
        (num_labels, 30, label_size // 30, 16),
    )
    points = sum(
        scale * rng.normal(size=shape) for scale, shape in zip((1, 0.3, 0.01), shapes)
    ).reshape(-1, 16)
    df = create_small_dataframe(
        spark,
        [(i, vector, i // label_size) for i, vector in enumerate(points.tolist())],
        SCHEMA,
    )
    vectors_df = df.selectExpr("vec_id AS node", "embedding", "label", "16 AS width")
    tiles_df = embedding_dedup._replicate_to_tiles(
        vectors_df, RangeJoinSettings(min_cosine=0.999)
    )
    pair_counts_df = tiles_df.groupBy("label", "cell", "down", "across").agg(
        expr(
            "count_if(part = down) * count_if(part = across) / IF(down = across, 2, 1) AS pairs"
        )
    )
    assert (
        max(row[1] for row in pair_counts_df.groupBy("label").sum("pairs").collect())
        < 0.25 * label_size**2 / 2
    )


def test_adds_pivots_only_while_savings_exceed_replication_cost():
    def count_pivots(dim):
        points = np.random.default_rng(3).normal(size=(1300, dim))
        return len(
            choose_pivots(
                points / np.linalg.norm(points, axis=1, keepdims=True),
                1024,
                50_000,
                0.2,
            )
        )

    assert count_pivots(256) == 2 and count_pivots(4) >= 32


def test_empty_input_returns_no_rows(spark):
    assert (
        find_similar_vectors(create_small_dataframe(spark, [], SCHEMA)).collect() == []
    )
