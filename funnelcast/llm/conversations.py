"""Shared helpers for operators on conversation tables (``conv_id``, ``turn``, ``role``, ``text``)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import checkpoint

DataFrameTransform = Callable[[DataFrame], DataFrame]


def route_by_length(
    turns: DataFrame,
    max_turns: int,
    short_fn: DataFrameTransform,
    long_fn: DataFrameTransform,
) -> DataFrame:
    """Apply ``short_fn`` to conversations of up to ``max_turns`` rows and ``long_fn`` to longer ones.

    Lengths are exact and computed by scanning only the id column. Null ids form one conversation.
    """
    keyed = turns.withColumn("key", struct("conv_id"))
    long_keys = checkpoint(
        keyed.groupBy("key").count().filter(col("count") > max_turns).select("key")
    )
    if long_keys.isEmpty():
        return short_fn(turns)
    short_turns, long_turns = (
        size_aware_join(keyed, long_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    return short_fn(short_turns.drop("key")).unionByName(
        long_fn(long_turns.drop("key"))
    )
