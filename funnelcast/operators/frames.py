"""DataFrame helpers shared across jobs: unions, spine joins, null filling and label filters."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, get, lit, posexplode_outer
from pyspark.sql.types import StructType

from funnelcast.schema import KNOWN_LABELS, LABEL_COLUMN, UNLABELLED


def named(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression in a mapping to its key."""
    return [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_features(
    df: DataFrame,
    id_cols: Sequence[str],
    value_col: str,
    dtype: str,
    skip_zeros: bool = False,
) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into ``feature`` (the name) and ``value_col`` (cast to ``dtype``).

    With ``skip_zeros``, zeros and nulls are filtered out before exploding.
    """
    feature_cols = [name for name in df.columns if name not in id_cols]
    values = F.expr(
        f"CAST(array({', '.join(map(quoted, feature_cols))}) AS array<{dtype}>)"
    )
    unpivoted_df = df.filter(lit(bool(feature_cols))).select(
        *id_cols, values.alias("values")
    )
    # Use outer explodes: an inner one makes Catalyst infer a filter on all columns, doubling planning time per column.
    if skip_zeros:
        nonzero_indices = F.expr(
            f"filter(sequence(0, {max(0, len(feature_cols) - 1)}), at -> get(values, at) != 0)"
        )
        unpivoted_df = unpivoted_df.withColumn(
            "position", explode_outer(nonzero_indices)
        ).filter("position IS NOT NULL")
        unpivoted_df = unpivoted_df.withColumn(value_col, get("values", "position"))
    else:
        unpivoted_df = unpivoted_df.select(
            *id_cols, posexplode_outer("values").alias("position", value_col)
        )
    return unpivoted_df.select(
        *id_cols,
        lit(feature_cols).cast("array<string>")[col("position")].alias("feature"),
        value_col,
    )


def join_to_spine(
    spine_df: DataFrame, features_df: DataFrame, key: str = "userid"
) -> DataFrame:
    """Left join ``features_df``, which must have one row per key, to ``spine_df``.

    Null numeric features are filled with 0. Spine columns and the label are never filled.
    """
    feature_cols = [
        name for name in features_df.columns if name not in (key, LABEL_COLUMN)
    ]
    return spine_df.join(features_df, key, "left").fillna(0, subset=feature_cols)


def mark_unlabelled(outcomes_df: DataFrame) -> DataFrame:
    """Fill null labels with -1, marking users with an unknown outcome for scoring."""
    return outcomes_df.fillna({LABEL_COLUMN: UNLABELLED})


def filter_labelled(df: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Return the labelled rows used for training."""
    return df.filter(col(label_col).isin(*KNOWN_LABELS))


def unlabelled(df: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Return the rows marked for scoring. Rows with a null label are excluded from both training and scoring."""
    return df.filter(col(label_col) == UNLABELLED)
