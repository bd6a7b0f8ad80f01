"""Data quality checks to run on input tables before building features."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from funnelcast.operators.frames import quoted
from funnelcast.operators.rollups import nan_to_null


def profile_columns(
    df: DataFrame, allowed_values: Mapping[str, Collection[int]]
) -> DataFrame:
    """Count rows, nulls (including NaN), distinct values and values outside ``allowed_values`` per column."""
    row_count = count("*")
    profiles = []
    for name in df.columns:
        column = col(quoted(name))
        invalid_count = (
            count_if(~column.isin(*allowed_values[name]))
            if name in allowed_values
            else lit(0).cast("bigint")
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - count(column)).alias("null_count"),
                count_distinct(column).alias("distinct_count"),
                invalid_count.alias("invalid_count"),
            )
        )
    return (
        nan_to_null(df).agg(array(*profiles).alias("reports")).select(inline("reports"))
    )


def check_referential_integrity(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return a one-row summary of null keys, orphans, childless parents and the maximum children per key."""
    child_counts_df = children.groupBy(key).agg(count("*").alias("children"))
    has_key = f"{quoted(key)} IS NOT NULL"
    is_orphan = f"{has_key} AND has_parent IS NULL"
    return (
        child_counts_df.join(
            parents.select(key, lit(True).alias("has_parent")), key, "full"
        )
        .selectExpr(
            "sum(children) AS child_rows",
            f"sum(children) FILTER (WHERE NOT {has_key}) AS null_rows",
            f"sum(children) FILTER (WHERE {is_orphan}) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_keys",
            "count_if(children IS NULL) AS childless_parents",
            f"max(children) FILTER (WHERE {has_key}) AS max_children",
        )
        .fillna(0)
    )
