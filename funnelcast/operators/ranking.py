"""Operations that depend on a global ordering, computed without a single-partition sort.

Rows are range-partitioned and each partition is processed independently. The results are then
combined using one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_divide,
)

from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import checkpoint


def add_row_index(
    df: DataFrame, order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add a consecutive 0-based index to distinct rows, ordered by ``order_cols``. The result is checkpointed."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"block": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("block").agg(F.min(index_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].block + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    offset_expr = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[block]")
    return partitioned_df.withColumn(index_col, col(index_col) + offset_expr).drop(
        "block"
    )


def add_row_index_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add a 0-based row index within each ``key`` (including null), ordered by ``order_cols``.

    Ties are broken arbitrarily. To handle skew, rows with the same key, even tied ones, can span partitions.
    """
    tiebreak_df = checkpoint(
        df.withColumns({"whole_key": struct(key), "tie": monotonically_increasing_id()})
    )
    indexed_df = add_row_index(tiebreak_df, [key, *order_cols, "tie"], index_col)
    key_offsets_df = checkpoint(
        indexed_df.groupBy("whole_key").agg(F.min(index_col).alias("first_number"))
    )
    index_in_key = col(index_col) - col("first_number")
    return size_aware_join(indexed_df, key_offsets_df, ["whole_key"]).select(
        *df.columns, index_in_key.alias(index_col)
    )


def roc_auc(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    score_col: str = "score",
) -> DataFrame:
    """Compute the exact ROC AUC per group, with counts of label 1 (``positives``) and label 0 (``negatives``).

    ``auc`` is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counted as half. It is null if either class is absent. Equal scores are aggregated before sorting.
    """
    positives = col("positives")
    negatives = col("negatives")
    count_exprs = [
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
    ]

    def count_negatives_below(window: WindowSpec) -> Column:
        running_total = F.sum(negatives).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (running_total - negatives).cast("double")

    within_partition_window = Window.partitionBy(*group_cols, "block").orderBy(
        score_col
    )
    cross_partition_window = Window.partitionBy(*group_cols).orderBy("block")
    return (
        scores_df.groupBy(*group_cols, score_col)
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
        .repartitionByRange(*group_cols, score_col)
        .withColumn("block", spark_partition_id())
        .withColumn(
            "wins",
            positives
            * (count_negatives_below(within_partition_window) + negatives / 2),
        )
        .groupBy(*group_cols, "block")
        .agg(*count_exprs, F.sum("wins").alias("wins"))
        .withColumn(
            "wins",
            col("wins") + positives * count_negatives_below(cross_partition_window),
        )
        .groupBy(*group_cols)
        .agg(*count_exprs, F.sum("wins").alias("wins"))
        .select(
            *group_cols,
            positives,
            negatives,
            try_divide("wins", positives.cast("double") * negatives).alias("auc"),
        )
        .fillna(0, subset=["positives", "negatives"])
    )


def max_abs_cumulative_sum(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return the maximum absolute cumulative sum of ``value_col`` per group, as ``largest``.

    Rows are ordered by ``order_col``, whose values must be distinct within a group.
    """

    def cumulative_sum(window: WindowSpec) -> Column:
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))

    return (
        df.repartitionByRange(*group_cols, order_col)
        .withColumn("block", spark_partition_id())
        .withColumn(
            "so_far",
            cumulative_sum(Window.partitionBy(*group_cols, "block").orderBy(order_col)),
        )
        .groupBy(*group_cols, "block")
        .agg(
            F.sum(value_col).alias(value_col),
            F.min("so_far").alias("low"),
            F.max("so_far").alias("high"),
        )
        .withColumn(
            "before",
            cumulative_sum(Window.partitionBy(*group_cols).orderBy("block"))
            - col(value_col),
        )
        .groupBy(*group_cols)
        .agg(expr("max(greatest(abs(before + low), abs(before + high))) AS largest"))
    )
