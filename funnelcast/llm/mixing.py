"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004).

If a source's target is 2.3 times its size, every document gets two copies, plus a third with
probability 0.3. The flight phase runs a random walk on these inclusion probabilities, preserving the
source's expected word and document counts, until all but a few are 0 or 1. The landing phase rounds
the rest to minimize the error in the two totals.

Running the flight phase on separate blocks of a source also preserves its totals, so a large source is
processed in parallel and only the undecided documents are merged, over as many levels as needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from funnelcast.llm.documents import WORD_PATTERN, text_or_empty
from funnelcast.operators.frames import quoted, union_all
from funnelcast.operators.ranking import add_row_index
from funnelcast.operators.skew import lookup_join, size_aware_join
from funnelcast.runtime import checkpoint, ship_package

# Maximum number of documents in the landing phase, which enumerates every possible rounding.
LANDING_UNITS = 16

# Landing cost of an error of one document, as a fraction of the mean document's word count.
DOCUMENT_COST = 0.05

# The flight phase spends up to LARGE_STEPS steps on documents larger than LARGE_FACTOR times the median size.
LARGE_STEPS, LARGE_FACTOR = 128, 4

PROBABILITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_share`` times the corpus word count, with up to ``max_repeats`` copies of a row."""

    total_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_rows: int = 2048

    def __post_init__(self):
        if self.block_rows < 4 * LANDING_UNITS:
            raise ValueError(f"a block needs at least {4 * LANDING_UNITS} rows")


DEFAULT_MIX_SETTINGS = MixSettings()


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` remain undecided.

    Both totals and each probability's expected value are preserved. Each step moves randomly forward or backward
    along a direction orthogonal to both constraints until some probability reaches 0 or 1.
    """
    probs = _resolve_large_units(probs.copy(), sizes, rng)
    undecided = _undecided_indices(probs)
    probs[undecided] = _resolve_unit_triples(
        probs[undecided], sizes[undecided], rng.random(len(undecided))
    )
    return np.where(
        np.minimum(probs, 1 - probs) <= PROBABILITY_TOLERANCE, probs.round(), probs
    )


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.minimum(probs, 1 - probs) > PROBABILITY_TOLERANCE)


def _resolve_large_units(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the largest undecided documents first, while enough others remain to offset the change."""
    size_threshold = LARGE_FACTOR * np.median(sizes)
    for _ in range(LARGE_STEPS):
        units = _undecided_indices(probs)
        prob, size = probs[units], sizes[units]
        if (
            len(units) <= LANDING_UNITS
            or size.max() <= size_threshold
            or np.ptp(np.delete(size, size.argmax())) == 0
        ):
            break
        is_largest = np.arange(len(units)) == size.argmax()
        weights = prob * (1 - prob) * ~is_largest
        deviation = size - np.average(size, weights=weights)
        direction = is_largest - weights * (
            1 / weights.sum() + deviation.max() * deviation / (weights @ deviation**2)
        )
        forward = 1 / np.maximum(direction / (1 - prob), -direction / prob).max()
        backward = 1 / np.maximum(direction / prob, -direction / (1 - prob)).max()
        probs[units] += direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
    return probs


def _resolve_unit_triples(
    probs: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> list[float]:
    """Run flight steps on three documents at a time.

    The direction is the cross product of their sizes with (1, 1, 1), which preserves both totals.
    """
    prob = probs.tolist()
    size = sizes.tolist()
    draw = draws.tolist()
    undecided: list[int] = []
    for unit in range(len(prob)):
        if len(undecided) + len(prob) - unit <= LANDING_UNITS:
            break
        undecided.append(unit)
        if len(undecided) < 3:
            continue
        a, b, c = (size[i] for i in undecided)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        components = [(i, delta) for i, delta in zip(undecided, direction) if delta]
        forward = min(((delta > 0) - prob[i]) / delta for i, delta in components)
        backward = min((prob[i] - (delta < 0)) / delta for i, delta in components)
        step = forward if draw[unit] * (forward + backward) < backward else -backward
        for i, delta in components:
            prob[i] += step * delta
        undecided = [
            i
            for i in undecided
            if PROBABILITY_TOLERANCE < prob[i] < 1 - PROBABILITY_TOLERANCE
        ]
    return prob


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities to minimize the word count error and, secondarily, the document count error."""
    undecided = _undecided_indices(probs)
    word_errors, doc_errors = np.zeros(1), np.zeros(1)
    for prob, size in zip(probs[undecided], sizes[undecided] / max(1.0, sizes.mean())):
        word_errors = np.concatenate(
            [word_errors - prob * size, word_errors + (1 - prob) * size]
        )
        doc_errors = np.concatenate([doc_errors - prob, doc_errors + 1 - prob])
    best_mask = np.argmin(np.hypot(word_errors, DOCUMENT_COST * doc_errors))
    rounded = probs.copy()
    rounded[undecided] = (best_mask >> np.arange(len(undecided))) & 1
    return rounded


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts null sources last."""
    return coalesce(concat(lit("named "), "source"), lit("unnamed")).alias("origin")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code-point order of source, null last."""
    sources = add_row_index(
        documents.select(_source_key(), "source").distinct(), ["origin"], "rank"
    )
    weight = lit([float(value) for value in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _with_word_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate each source's ``target`` word count by weight, redistributing any excess over a source's cap."""
    cap = (col("source_size") * settings.max_repeats).cast("double")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (
            settings.total_share * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by([("place", "ascending"), ("doc_id", "ascending")])
    sizes = block["size"].to_numpy()
    probs = run_flight_phase(
        block["chance"].to_numpy(),
        sizes,
        np.random.default_rng(abs(block["place"][0].as_py())),
    )
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.drop_columns(["chance", "block", "place"]).append_column(
        "chance", pa.array(probs)
    )


def _balanced_sample(units: DataFrame, settings: MixSettings) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1. ``blocks`` is the initial number of blocks for the unit's source."""
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    next_block_count = ceil(col("blocks") * LANDING_UNITS / settings.block_rows)
    decided_dfs = []
    for level in count():
        decided_dfs.append(units.filter(~is_undecided))
        units = units.filter(is_undecided)
        if units.isEmpty():
            return union_all(decided_dfs)
        hash_keys = lit(settings.seed), lit(level), "doc_id"
        hash_columns = {
            "block": pmod(xxhash64(*hash_keys), "blocks"),
            "place": xxhash64(*hash_keys, "origin"),
        }
        blocks = units.withColumns(hash_columns).groupBy("origin", "block")
        updated_units = blocks.applyInArrow(
            _run_block_flight_phase, units.schema.toNullable()
        )
        units = checkpoint(updated_units.withColumn("blocks", next_block_count))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = DEFAULT_MIX_SETTINGS,
) -> DataFrame:
    """Compute how many ``copies`` of each whole document to sample, given one ``weight`` per ``source``.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``, ``copies``
    and ``taken`` (sampled words). The sample depends on the seed and the ids, not on partitioning or row order.

    A null source is treated as its own source, and a missing weight defaults to 0. A null or blank text has
    size 0 and is never sampled. Rows with the same id (including null) and source count as one document with
    their word counts summed. Other columns are ignored, and empty input produces empty output.
    """
    ship_package(documents.sparkSession)
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    units = checkpoint(
        documents.groupBy("doc_id", "source", _source_key()).agg(
            F.sum(word_count).alias("size")
        )
    )
    sources = units.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        ceil(F.count("*") / settings.block_rows).alias("blocks"),
    )
    weighted_sources = sources.join(
        weights.select(_source_key(), col("weight").cast("double")), "origin", "left"
    )
    targets = _with_word_targets(
        checkpoint(weighted_sources.fillna(0, "weight")), settings
    ).drop("weight")

    source_rate = least(try_divide("target", "source_size"), lit(settings.max_repeats))
    rate = when(col("size") > 0, source_rate).otherwise(0.0)
    unit_rates = size_aware_join(units, targets, ["origin"]).withColumns(
        {"sure": floor(rate), "chance": rate % 1}
    )
    copies = col("sure") + col("chance").cast("long")
    return _balanced_sample(unit_rates, settings).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = DEFAULT_MIX_SETTINGS,
) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, preserving its id and all other columns."""
    join_key = struct("doc_id", "source").alias("unit")
    copy_counts = (
        plan_mix(documents, weights, settings)
        .filter("copies > 0")
        .select(join_key, "copies")
    )
    sampled = lookup_join(
        documents.select(join_key, struct("*").alias("row")),
        copy_counts,
        ["unit"],
        "inner",
    )
    repeated = sampled.select("row", explode(sequence(lit(1), "copies")))
    return repeated.select(*(f"row.{quoted(name)}" for name in documents.columns))
