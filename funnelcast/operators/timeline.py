"""Ordered per-user action timelines with the durations between consecutive actions.

Actions are ordered by time, then type, so duplicates are adjacent. The timeline adds these columns:

``seq``      1-based position of the action in the user's history
``gap``      seconds since the user's previous action of any type, null for the first
``dwell``    seconds until the user's next action of any type, null for the last
``recency``  seconds before the user's last action

A duration that overflows 64 bits, which only a corrupt timestamp can cause, is null.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_subtract,
    when,
)

from funnelcast.operators.skew import apply_with_skew_split, lookup_join, time_bucket
from funnelcast.runtime import checkpoint, get_shuffle_partitions
from funnelcast.schema import ACTION_COLUMNS

# Duplicates of an action are exploded back into rows in chunks of at most this size.
DUPLICATES_PER_CHUNK = 10_000


def drop_incomplete_actions(actions: DataFrame) -> DataFrame:
    """Drop actions with a null type or time, both of which occur in the log."""
    return actions.filter("actiontype IS NOT NULL AND actiontime IS NOT NULL")


def filter_by_types(actions: DataFrame, types: Iterable[int]) -> DataFrame:
    """Return the rows with one of the given action types."""
    return actions.filter(col("actiontype").isin(*types))


def get_last_action_times(actions: DataFrame) -> DataFrame:
    """Return each active user's latest action time as ``last_time``."""
    return (
        drop_incomplete_actions(actions)
        .groupBy("userid")
        .agg(F.max("actiontime").alias("last_time"))
    )


def with_recency(
    actions: DataFrame, types: Iterable[int], last_times_df: DataFrame
) -> DataFrame:
    """Add ``recency`` to complete actions of the given types, without sorting, using ``get_last_action_times`` output."""
    filtered_df = filter_by_types(drop_incomplete_actions(actions), types).select(
        *ACTION_COLUMNS
    )
    recency = try_subtract("last_time", "actiontime")
    return lookup_join(filtered_df, last_times_df, ["userid"], "inner").withColumn(
        "recency", recency
    )


def build_timeline(
    actions: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    tracked_types: Sequence[int] = (),
    hot_user_hashes: list[int] | None = None,
) -> DataFrame:
    """Build a timeline with one row per complete action.

    ``transform`` applies further per-user processing. It runs before the regular and hot users are
    unioned, so its aggregations and joins reuse the single shuffle by user. Passing ``tracked_types``
    adds a ``may_be_latest`` column, which is true for at least the latest action of each of those types.
    Pass ``hot_user_hashes``, if already known, to skip sampling the log.
    """

    def process_hot_users(df: DataFrame) -> DataFrame:
        df = _restore_duplicates(checkpoint(_build_sliced_timeline(df)))
        return transform(
            df.withColumn("may_be_latest", col("actiontype").isin(*tracked_types))
            if tracked_types
            else df
        )

    complete_df = drop_incomplete_actions(actions).select(*ACTION_COLUMNS)
    return apply_with_skew_split(
        complete_df,
        ["userid"],
        lambda df: transform(_build_unsliced_timeline(df, tracked_types)),
        process_hot_users,
        hot_user_hashes,
    )


def _build_unsliced_timeline(
    actions: DataFrame, tracked_types: Sequence[int]
) -> DataFrame:
    user_window = Window.partitionBy("userid").orderBy("actiontime", "actiontype")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time = col("actiontime")
    latest_times = [
        F.max(when(col("actiontype") == action_type, time)).over(unbounded_window)
        for action_type in tracked_types
    ]
    return actions.repartition("userid").select(
        "userid",
        row_number().over(user_window).cast("bigint").alias("seq"),
        "actiontype",
        "actiontime",
        try_subtract(time, lag(time).over(user_window)).alias("gap"),
        try_subtract(lead(time).over(user_window), time).alias("dwell"),
        try_subtract(F.max(time).over(unbounded_window), time).alias("recency"),
        *([time.isin(*latest_times).alias("may_be_latest")] if tracked_types else []),
    )


def _build_sliced_timeline(actions: DataFrame) -> DataFrame:
    """Build a deduplicated timeline with each action's occurrence count and offset in the user's history.

    Each window partition holds either one time bucket of a user's distinct actions or one row per bucket.
    """
    time = col("actiontime")
    deduplicated_df = (
        actions.groupBy(*ACTION_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("slice", time_bucket("actiontime"))
    )
    cross_bucket_window = Window.partitionBy("userid").orderBy("slice")
    bucket_boundaries_df = (
        deduplicated_df.groupBy("userid", "slice")
        .agg(
            F.min(time).alias("opens"),
            F.max(time).alias("closes"),
            F.sum("copies").alias("size"),
        )
        .select(
            "userid",
            "slice",
            lag("closes").over(cross_bucket_window).alias("time_before"),
            lead("opens").over(cross_bucket_window).alias("time_after"),
            (F.sum("size").over(cross_bucket_window) - col("size")).alias(
                "rows_before"
            ),
            F.max("closes").over(Window.partitionBy("userid")).alias("last_time"),
        )
    )
    bucket_window = Window.partitionBy("userid", "slice").orderBy(
        "actiontime", "actiontype"
    )
    return deduplicated_df.join(bucket_boundaries_df, ["userid", "slice"]).select(
        *ACTION_COLUMNS,
        "copies",
        (
            col("rows_before") + F.sum("copies").over(bucket_window) - col("copies")
        ).alias("rows_before"),
        try_subtract(
            time, coalesce(lag(time).over(bucket_window), "time_before")
        ).alias("gap"),
        try_subtract(
            coalesce(lead(time).over(bucket_window), "time_after"), time
        ).alias("dwell"),
        try_subtract("last_time", time).alias("recency"),
    )


def _restore_duplicates(deduplicated_df: DataFrame) -> DataFrame:
    """Explode back to one row per occurrence. Only the first can have a nonzero gap, and only the last a nonzero dwell."""
    chunk_start = col("start")
    num_copies = col("copies")
    copy_index = col("copy")
    return (
        deduplicated_df.withColumn(
            "start", explode(sequence(lit(1), num_copies, lit(DUPLICATES_PER_CHUNK)))
        )
        .repartition(
            get_shuffle_partitions(deduplicated_df.sparkSession),
            *ACTION_COLUMNS,
            "start",
        )
        .withColumn(
            "copy",
            explode(
                sequence(
                    chunk_start,
                    least(chunk_start + (DUPLICATES_PER_CHUNK - 1), num_copies),
                )
            ),
        )
        .select(
            "userid",
            (col("rows_before") + copy_index).alias("seq"),
            "actiontype",
            "actiontime",
            when(copy_index == 1, col("gap")).otherwise(0).alias("gap"),
            when(copy_index == num_copies, col("dwell")).otherwise(0).alias("dwell"),
            "recency",
        )
    )
