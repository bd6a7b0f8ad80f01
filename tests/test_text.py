"""Tests for word embeddings, mean text vectors and two-means clustering."""

import random
import unicodedata
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from funnelcast.operators.frames import create_small_dataframe
from funnelcast.queries.text import text_clusters, vector_two_means, word_embeddings
from tests.odd_tables import PROFILE_USERS
from tests.support import assert_same_rows, get_mode

TEXT_SCHEMA = "userid bigint, tokens array<string>"


def tokenize_user_comments(comments, user_id):
    parts = (
        get_mode(comment[column] for comment in comments if comment[0] == user_id)
        for column in (3, 4)
    )
    text = " ".join(filter(None, parts))
    char_groups = groupby(
        text, lambda char: char == "_" or unicodedata.category(char)[0] in "LN"
    )
    return ["".join(chars) for is_word, chars in char_groups if is_word]


def cosine_similarity(a, b):
    return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)


def assert_clusters_converged(vectors, labels):
    """Assert that both clusters are non-empty, cluster 0 is at least as large, and each vector has the nearest centroid.

    Return the squared Euclidean distance from each vector to its assigned centroid.
    """
    vectors, labels = np.array(vectors), np.array(labels)
    assert (labels == 0).sum() >= (labels == 1).sum() > 0
    distances = np.array(
        [
            ((vectors - vectors[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in (0, 1)
        ]
    )
    assert (distances.argmin(axis=0) == labels).all()
    return distances.min(axis=0)


@pytest.fixture(scope="module")
def two_topics(spark):
    """Build a tokenized corpus with two topics: "sea" (users 0-399) and "hill" (users 400-699).

    Each topic includes one rare token. User 700 has a single token that co-occurs with no others.
    """
    rng = random.Random(7)
    documents = [
        [f"{topic}{rng.randrange(10)}" for _ in range(8)]
        for topic in ["sea"] * 400 + ["hill"] * 300
    ]
    documents[0].insert(0, "kelp")
    documents[-1].append("scree")
    return create_small_dataframe(
        spark, list(enumerate([*documents, ["alone"]])), TEXT_SCHEMA
    )


def test_word_embeddings_returns_vector_and_exact_count_per_word(
    spark, odd, odd_folder
):
    rows = word_embeddings(spark, odd_folder).collect()
    expected = Counter(
        word
        for user_id in PROFILE_USERS
        for word in tokenize_user_comments(odd["user_comment"], user_id)
    )
    assert_same_rows([row[:2] for row in rows], expected.items())
    assert all(
        len(row.vector) == 50 and np.isfinite(row.vector).all() and any(row.vector)
        for row in rows
    )


def test_text_clusters_converge_on_edge_case_text(spark, odd, odd_folder):
    rows = text_clusters(spark, odd_folder).collect()
    expected = [
        (user_id, len(tokenize_user_comments(odd["user_comment"], user_id)))
        for user_id in PROFILE_USERS
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(any(row.vector) == (row.token_count > 0) for row in rows)
    assert_clusters_converged(
        [row.vector for row in rows], [row.sentiments for row in rows]
    )


def test_two_means_finds_separated_clusters_and_excludes_invalid_vectors(
    spark, odd, odd_folder
):
    rows = sorted(vector_two_means(spark, odd_folder).collect())
    assert [row[:2] for row in rows] == list(enumerate([0] * 25 + [1] * 10 + [0]))
    vectors = np.array(
        [vector for _, vector in odd["embeddings"][:36]], dtype=np.float32
    ).astype(float)
    assert [row.distance for row in rows] == pytest.approx(
        assert_clusters_converged(vectors, [row.cluster_id for row in rows])
    )
