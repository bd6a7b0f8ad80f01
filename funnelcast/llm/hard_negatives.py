"""Hard negative mining for contrastive training: find rows of other labels that score high, but below a positive.

A row that scores almost as high as a positive is often a mislabelled positive, so negatives are taken from a
window relative to each positive's score. The positive and negative searches are exact and share one ``VectorIndex``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from funnelcast.llm.gnat import SCORE_LIMIT
from funnelcast.llm.vector_index import (
    DEFAULT_INDEX_SETTINGS,
    IndexSettings,
    VectorIndex,
    is_indexable,
)
from funnelcast.runtime import checkpoint


@dataclass(frozen=True)
class MiningSettings:
    """Maximum ``positives`` per anchor and ``negatives`` per positive, and the score window for negatives in percent."""

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    index: IndexSettings = DEFAULT_INDEX_SETTINGS

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "ask for at least one positive and one negative, within 0 to 100 percent"
            )


DEFAULT_MINING_SETTINGS = MiningSettings()


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = DEFAULT_MINING_SETTINGS,
) -> DataFrame:
    """Mine triplets from rows of ``vec_id``, ``label`` and ``embedding``, using rows matching ``is_anchor`` as anchors.

    The score is the inner product of two integer-quantised vectors. Rows are ranked by score descending, then by id.
    An anchor's positives are the top other rows with the same label. For each positive, the negatives are the top
    rows of other labels scoring from ``min_percent`` to ``max_percent`` of its score, so a positive that scores below
    0 has none. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A row is excluded if its id, label or vector is null, if a component is null or non-finite, or if the vector is
    so large that a score could overflow 63 bits. Shorter vectors, including empty ones, are zero-padded. Duplicate
    ids keep the first row ordered by label and vector. Extra columns are ignored; empty input produces empty output.
    """
    vectors = _prepare_vectors(embeddings, is_anchor, settings.index.scale)
    index = VectorIndex.of(vectors.drop("is_anchor"), settings.index)
    anchors = checkpoint(vectors.filter("is_anchor").drop("is_anchor"))

    unbounded_queries = anchors.withColumns(
        {"floors": lit([-SCORE_LIMIT]), "ceilings": lit([SCORE_LIMIT])}
    )
    positives = index.search(
        unbounded_queries, settings.positives, same_label=True
    ).selectExpr(
        "query_id",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    negatives = index.search(
        anchors.join(_negative_score_windows(positives, settings), "vec_id"),
        settings.negatives,
        False,
    )
    return negatives.join(positives, ["query_id", "window"]).selectExpr(
        "query_id AS anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_vectors(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    rows = rows.dropna(subset=["vec_id", "label"])
    valid_rows = rows.filter(is_indexable("embedding", scale))
    if rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_rows
    min_row = F.min(struct("label", "embedding", "is_anchor")).alias("least")
    return checkpoint(
        valid_rows.groupBy("vec_id").agg(min_row).select("vec_id", "least.*")
    )


def _negative_score_windows(
    positives: DataFrame, settings: MiningSettings
) -> DataFrame:
    """Return each anchor's ``floors`` and ``ceilings``: one window per positive by rank, padded with empty windows."""

    def build_bounds(
        round_fn: Callable[[Column], Column], percent: int, padding: int
    ) -> Column:
        def get_bound(position: Column) -> Column:
            exact_bound = get("scores", position).cast("decimal(20, 0)") * percent / 100
            return coalesce(round_fn(exact_bound).cast("long"), lit(padding))

        return transform(sequence(lit(0), lit(settings.positives - 1)), get_bound)

    sorted_scores = sort_array(collect_list("positive_score"), asc=False).alias(
        "scores"
    )
    return (
        positives.groupBy(col("query_id").alias("vec_id"))
        .agg(sorted_scores)
        .select(
            "vec_id",
            build_bounds(ceil, settings.min_percent, SCORE_LIMIT).alias("floors"),
            build_bounds(floor, settings.max_percent, -SCORE_LIMIT).alias("ceilings"),
        )
    )
