"""Skew-aware joins and running aggregates that stay parallel when one key dominates a table.

A cheap sampling pass estimates the row count per key. Regular keys then use the standard single-shuffle
plan, and hot (heavy) keys use a plan that splits them across tasks. The estimate only selects the plan and
never affects results: every row goes through exactly one of the two plans, and both give the same exact answer.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    rand,
    when,
    xxhash64,
)

from funnelcast.operators.frames import named
from funnelcast.runtime import checkpoint

HEAVY_ROWS_SETTING = "spark.funnelcast.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 100_000

# Limits how many hot keys are collected and broadcast. Above this limit all keys are split, which needs no key list.
MAX_HEAVY_KEYS = 10_000

# Maximum number of salt values per key when all keys of a join are salted.
MAX_SALTS = 2**20

# Expected sample count for a key at the hot-key threshold, enough to estimate its size to within about 5%.
PROBE_HITS = 400

BROADCAST_BYTES_SETTING = "spark.funnelcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Row size is estimated as the byte length of its string form plus this hash table overhead.
ROW_OVERHEAD_BYTES = 32

# Width, in seconds, of the time buckets that a hot key is split into.
SLICE_SECONDS = 3600

TASK_ROWS_SETTING = "spark.funnelcast.taskRows"
DEFAULT_TASK_ROWS = 500_000


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))


def _get_sampling_params(spark: SparkSession) -> tuple[float, int]:
    """Return the sampling fraction and the expected sample count for a key at the hot-key threshold."""
    threshold = _get_hot_key_threshold(spark)
    min_sample_count = min(PROBE_HITS, threshold)
    return min_sample_count / threshold, min_sample_count


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses every core and caps tasks at about ``spark.funnelcast.taskRows`` rows.

    Spark sizes tasks by compressed bytes, but narrow rows take many times that space once grouped and sorted.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(
        rows.count() / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def heavy_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys. A list longer than ``MAX_HEAVY_KEYS`` may be truncated.

    A key is hot if it has roughly ``spark.funnelcast.heavyKeyRows`` rows or more. Null counts as a key.
    """
    fraction, min_sample_count = _get_sampling_params(df.sparkSession)
    counts = df.sample(fraction=fraction, seed=0).groupBy(xxhash64(*keys)).count()
    top_keys = (
        counts.filter(col("count") >= min_sample_count)
        .orderBy(desc("count"))
        .take(MAX_HEAVY_KEYS + 1)
    )
    return [key_hash for key_hash, _ in top_keys]


def collect_values_and_hot_keys(
    df: DataFrame, value: Column, max_values: int, keys: Sequence[str]
) -> tuple[list[int], list[int]]:
    """Collect the distinct non-null numbers in ``value`` and the hot-key hashes in a single scan.

    Values come from all rows, while hot keys are sampled as in ``heavy_keys``. If more than
    ``max_values`` values are returned, both lists may be truncated.
    """
    fraction, min_sample_count = _get_sampling_params(df.sparkSession)
    projected_df = df.select(
        value.alias("value"), when(rand(0) < fraction, xxhash64(*keys)).alias("key")
    )
    counts = (
        projected_df.unpivot([], None, "kind", "number")
        .dropna()
        .groupBy("kind", "number")
        .count()
    )
    filtered_counts = counts.filter(
        (col("kind") == "value") | (col("count") >= min_sample_count)
    )
    results = filtered_counts.orderBy(col("kind") == "key", desc("count")).take(
        max_values + MAX_HEAVY_KEYS + 1
    )
    return [row.number for row in results if row.kind == "value"], [
        row.number for row in results if row.kind == "key"
    ]


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    plain: Callable[[DataFrame], DataFrame],
    split: Callable[[DataFrame], DataFrame],
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Apply ``plain`` to regular keys and ``split`` to hot keys, sampled unless ``hot_key_hashes`` is given."""
    if hot_key_hashes is None:
        hot_key_hashes = heavy_keys(df, keys)
    if not hot_key_hashes:
        return plain(df)
    if len(hot_key_hashes) > MAX_HEAVY_KEYS:
        return split(df)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    return plain(df.filter(~is_hot)).unionByName(split(df.filter(is_hot)))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a skew-aware many-to-one join of ``rows`` to a ``lookup`` with at most one row per key.

    Rows with hot keys are not shuffled: their matching lookup rows, at most ``MAX_HEAVY_KEYS``, are
    broadcast instead. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Both inputs
    may be read more than once, so checkpoint any that is expensive to compute.
    """
    keys = list(keys)
    hot_key_hashes = heavy_keys(rows, keys)
    if not hot_key_hashes:
        return rows.join(lookup, keys, how)
    if len(hot_key_hashes) > MAX_HEAVY_KEYS:
        return _salted_join(rows, lookup, keys, how)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    # Align the join key types, since equal values only hash equally if they have the same type.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(dtype) for key, dtype in rows.select(*keys).dtypes}
    )
    regular_df = rows.filter(~is_hot).join(lookup, keys, how)
    return regular_df.unionByName(
        rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with one salt per chunk of consecutive rows, replicating lookup rows only for the salts that need them."""
    chunk_id = expr(
        f"monotonically_increasing_id() div {_get_hot_key_threshold(rows.sparkSession)}"
    )
    salted_df = checkpoint(
        rows.withColumn("_salt", pmod(xxhash64(chunk_id), MAX_SALTS))
    )
    replicated_lookup = salted_df.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join ``lookup`` if it fits in ``spark.funnelcast.broadcastBytes``, otherwise use ``lookup_join``.

    Intended for a ``lookup`` that is usually small and cheap to read twice, as its size is estimated first.
    When it is broadcast, ``rows`` is read once and is not shuffled.
    """
    (size_bytes,) = lookup.selectExpr(
        f"sum(octet_length(string(struct(*))) + {ROW_OVERHEAD_BYTES})"
    ).first()
    if (size_bytes or 0) <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, a table of distinct keys."""
    return size_aware_join(rows, keys_df, keys_df.columns, "left_semi")


def time_bucket(time: str) -> Column:
    """Return the index of the time bucket used to split a hot key's history.

    The result is non-nullable, so joining on it adds no null filter that would prevent shuffle reuse.
    """
    return coalesce(floor(col(time) / SLICE_SECONDS), lit(0))


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function paired with a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


RUNNING_SUM = MergeableAggregate(
    F.sum, lambda left, right: coalesce(left + right, left, right)
)
RUNNING_MAX = MergeableAggregate(F.max, greatest)


def running_by_second(
    rows: DataFrame,
    key: str,
    time: str,
    measures: Mapping[str, Column | str],
    running: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Aggregate rows per key and second, then compute running aggregates of selected measures per key.

    Returns one row per key and second with the ``measures``, plus a ``NAME_so_far`` column for every name
    in ``running``, covering that second and all earlier ones. Hot keys are accumulated within each time bucket
    and merged with the aggregate of the preceding buckets. Larger inputs increase the task count, not the task size.
    """
    num_partitions = estimate_num_partitions(rows)

    def aggregate_by_second(df: DataFrame) -> DataFrame:
        return df.groupBy(key, time).agg(*named(measures))

    def build_running_columns(*partition_columns: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(time)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: agg.aggregate(name).over(window) for name, agg in running.items()}

    def accumulate_regular_keys(df: DataFrame) -> DataFrame:
        totals = {
            f"{name}_so_far": total
            for name, total in build_running_columns(key).items()
        }
        return aggregate_by_second(df.repartition(num_partitions, key)).withColumns(
            totals
        )

    def accumulate_hot_keys(df: DataFrame) -> DataFrame:
        per_second_df = checkpoint(aggregate_by_second(df)).withColumn(
            "slice", time_bucket(time)
        )
        preceding_window = (
            Window.partitionBy(key)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            per_second_df.groupBy(key, "slice")
            .agg(*(agg.aggregate(name).alias(name) for name, agg in running.items()))
            .select(
                key,
                "slice",
                *(
                    agg.aggregate(name).over(preceding_window).alias(f"{name}_carried")
                    for name, agg in running.items()
                ),
            )
        )
        totals = {
            f"{name}_so_far": running[name].merge(total, col(f"{name}_carried"))
            for name, total in build_running_columns(key, "slice").items()
        }
        partitioned_df = per_second_df.repartition(num_partitions, key, "slice")
        return partitioned_df.join(carryover_df, [key, "slice"]).select(
            key, time, *measures, *named(totals)
        )

    return apply_with_skew_split(
        rows, [key], accumulate_regular_keys, accumulate_hot_keys
    )
