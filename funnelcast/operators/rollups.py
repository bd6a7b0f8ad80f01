"""Features derived from a relationship: parent attribute lookups and child aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from funnelcast.operators.frames import named, quoted
from funnelcast.operators.skew import lookup_join

# Skewness within this tolerance of zero is treated as floating-point error.
SKEWNESS_EPSILON = 1e-9


def join_parent_columns(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str, prefix: str
) -> DataFrame:
    """Left join the parent's non-key columns to each child as ``<prefix>_<column>``. Orphans get nulls."""
    parent_cols = {
        f"{prefix}_{column}": col(quoted(column))
        for column in parents.columns
        if column != key
    }
    lookup_df = parents.select(col(key).alias(foreign_key), *named(parent_cols))
    return lookup_join(children, lookup_df, [foreign_key]).select(
        *map(quoted, [*children.columns, *parent_cols])
    )


def aggregate_children(
    parents: DataFrame,
    key: str,
    children: DataFrame,
    foreign_key: str,
    prefix: str,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    times: Sequence[str] = (),
) -> DataFrame:
    """Aggregate child rows and join the statistics to each parent, ignoring null and NaN values.

    Adds ``count_<prefix>``, and ``<statistic>_<prefix>_<column>`` for the sum, mean, std, min, max and skew
    of ``numeric`` columns, the min and max of ``times``, and the mode and distinct count of ``categorical``
    columns. Parents without children get 0 for counts and null for other statistics. Orphans are dropped.
    """
    children = nan_to_null(children)
    agg_exprs = {f"count_{prefix}": count("*")}
    for column in numeric:
        agg_exprs |= {
            f"{statistic}_{prefix}_{column}": expr
            for statistic, expr in _moment_aggregates(column).items()
        }
    for column in times:
        agg_exprs |= {
            f"min_{prefix}_{column}": F.min(quoted(column)),
            f"max_{prefix}_{column}": F.max(quoted(column)),
        }
    joined_df = parents.join(
        children.groupBy(col(foreign_key).alias(key)).agg(*named(agg_exprs)),
        key,
        "left",
    )
    if categorical:
        modes_df = compute_modes(children, foreign_key, categorical, prefix)
        joined_df = joined_df.join(
            modes_df.withColumnRenamed(foreign_key, key), key, "left"
        )
    count_cols = [
        f"count_{prefix}",
        *(f"distinct_{prefix}_{column}" for column in categorical),
    ]
    return joined_df.fillna(0, subset=list(map(quoted, count_cols)))


def compute_modes(
    df: DataFrame, key: str, columns: Sequence[str], prefix: str
) -> DataFrame:
    """Compute each column's mode and distinct count per key, ignoring nulls. Ties go to the lowest value.

    Rows are pre-aggregated by key and value, which distributes skewed or high-cardinality keys
    across the cluster and lets the mode be selected with constant memory per key.
    """
    quoted_cols = list(map(quoted, columns))
    value_counts_df = df.groupingSets(
        [[key, quoted_col] for quoted_col in quoted_cols], key, *quoted_cols
    ).agg(count("*").alias("_tally"))
    agg_exprs = {}
    for column, quoted_col in zip(columns, quoted_cols):
        agg_exprs[f"mode_{prefix}_{column}"] = F.expr(
            f"(min(struct(-_tally, {quoted_col} AS value)) FILTER (WHERE {quoted_col} IS NOT NULL)).value"
        )
        agg_exprs[f"distinct_{prefix}_{column}"] = count(quoted_col)
    return value_counts_df.groupBy(key).agg(*named(agg_exprs))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {
            name: F.expr(f"IF(isnan({quoted(name)}), NULL, {quoted(name)})")
            for name in float_cols
        }
    )


def _moment_aggregates(column: str) -> dict[str, Column]:
    """Build numeric aggregates with population std and skewness, which are exactly 0 and null for constant values."""
    x = quoted(column)
    has_variance = f"min({x}) < max({x})"
    statistics = {
        "sum": f"sum({x})",
        "mean": f"avg({x})",
        "std": f"CASE WHEN {has_variance} THEN stddev_pop({x}) WHEN count({x}) > 0 THEN 0D END",
        "min": f"min({x})",
        "max": f"max({x})",
        "skew": f"CASE WHEN {has_variance} THEN IF(abs(skewness({x})) <= {SKEWNESS_EPSILON}, 0D, skewness({x})) END",
    }
    return {statistic: F.expr(sql) for statistic, sql in statistics.items()}
