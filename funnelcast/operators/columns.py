"""Column-level operations on a feature table: column deduplication and feature vector assembly."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from funnelcast.operators.frames import quoted
from funnelcast.schema import LABEL_COLUMN

# Tree learners reject infinity, so values are clipped to this bound, which fits in a 32-bit float.
MAX_FEATURE_VALUE = 1e30

# Column metadata key for the names of the features stored in a sparse column.
FEATURE_NAMES_KEY = "listed_names"


def find_duplicate_columns(df: DataFrame, key: str = "userid") -> dict[str, str]:
    """Map each duplicate column to the first column that equals it on every row.

    Comparison is null-safe, and numbers are compared by value regardless of type. The first pass
    hashes every column; the second compares columns with matching hashes.
    """
    candidate_groups = _group_by_fingerprint(df, key)
    duplicates = {}
    while pairs := [
        (name, first) for first, *others in candidate_groups for name in others
    ]:
        mismatch_flags = df.selectExpr(
            *(f"any(NOT ({quoted(a)} <=> {quoted(b)}))" for a, b in pairs)
        ).first()
        duplicates.update(
            pair
            for pair, has_mismatch in zip(pairs, mismatch_flags)
            if not has_mismatch
        )
        remaining_groups = (
            [name for name in group[1:] if name not in duplicates]
            for group in candidate_groups
        )
        candidate_groups = [group for group in remaining_groups if group]
    return duplicates


def _group_by_fingerprint(df: DataFrame, key: str) -> list[list[str]]:
    dtypes = {
        field.name: (
            "double"
            if isinstance(field.dataType, NumericType)
            else field.dataType.simpleString()
        )
        for field in df.schema
        if field.name != key
    }
    if not dtypes:
        return []
    fingerprints = df.selectExpr(
        *(
            f"bit_xor(xxhash64({quoted(key)}, CAST({quoted(name)} AS {dtype})))"
            for name, dtype in dtypes.items()
        )
    ).first()
    groups = defaultdict(list)
    for (name, dtype), fingerprint in zip(dtypes.items(), fingerprints):
        groups[dtype, fingerprint].append(name)
    return list(groups.values())


def without_duplicates(
    df: DataFrame, duplicates: Mapping[str, str], protected_cols: Collection[str] = ()
) -> DataFrame:
    """Drop the columns found by ``find_duplicate_columns``, except those in ``protected_cols``."""
    return df.drop(*(name for name in duplicates if name not in protected_cols))


def assemble_sparse_features(
    df: DataFrame,
    input_cols: Sequence[str] | None = None,
    sparse_cols: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Replace ``input_cols`` (by default all but the user id and label) with a sparse ``features`` vector.

    The vector is a struct of the ascending ``indices`` and the ``values`` of the non-zero features. Null and NaN
    are treated as 0, and infinities are clipped to +/- ``MAX_FEATURE_VALUE``.

    ``sparse_cols`` maps columns that are already sparse to their feature names. Each holds structs of ``at``, a
    1-based index into those names, and ``value``. Columns with names under the ``FEATURE_NAMES_KEY`` metadata
    key are handled the same way. Use ``get_feature_names`` to read all feature names from the result.
    """
    metadata_names = {
        field.name: field.metadata[FEATURE_NAMES_KEY]
        for field in df.schema
        if FEATURE_NAMES_KEY in field.metadata
    }
    dtypes = dict(df.dtypes)
    sparse_cols = {**metadata_names, **(sparse_cols or {})}
    if input_cols is None:
        input_cols = [name for name in dtypes if name not in ("userid", LABEL_COLUMN)]
    feature_names, array_exprs, indices, values = [], {}, [], []
    for is_sparse, col_group in groupby(input_cols, key=sparse_cols.__contains__):
        if is_sparse:
            for name in col_group:
                indices.append(
                    f"coalesce(transform({quoted(name)}.at, at -> at - 1 + {len(feature_names)}), array())"
                )
                values.append(
                    f"coalesce(CAST({quoted(name)}.value AS array<double>), array())"
                )
                feature_names += sparse_cols[name]
        else:
            values_col, dense_cols = f"_cells_{len(array_exprs)}", list(col_group)
            index_exprs = (
                _nonzero_index_sql(name, dtypes[name], i)
                for i, name in enumerate(dense_cols, start=len(feature_names))
            )
            array_exprs[f"{values_col}_at"] = (
                f"array_remove(array({', '.join(index_exprs)}), -1)"
            )
            array_exprs[values_col] = (
                f"array_remove(array({', '.join(_finite_value_sql(name, dtypes[name]) for name in dense_cols)}), 0D)"
            )
            indices.append(f"{values_col}_at")
            values.append(values_col)
            feature_names += dense_cols
    vector = expr(
        f"struct(concat({', '.join(indices)}) AS indices, concat({', '.join(values)}) AS values)"
    )
    passthrough_cols = [quoted(name) for name in dtypes if name not in input_cols]
    # Build the arrays in a separate projection, since Spark skips codegen for lambdas and generators over wide rows.
    narrow_df = df.selectExpr(
        *passthrough_cols,
        *map(quoted, sparse_cols),
        *(f"{sql} AS {name}" for name, sql in array_exprs.items()),
    )
    # Exploding a single-element array stops Spark from assembling the vectors of a local relation on the
    # driver, where concurrent jobs would share lambda variables.
    exploded_df = narrow_df.selectExpr(
        *passthrough_cols,
        f"inline(array(struct({', '.join([*array_exprs, *map(quoted, sparse_cols)])})))",
    )
    return exploded_df.select(
        *passthrough_cols, vector.alias("features", metadata={"names": feature_names})
    )


def to_dense_features(df: DataFrame) -> DataFrame:
    """Convert the sparse ``features`` vector to a plain array, for tools that require dense input."""
    element_sql = "coalesce(get(features.values, int(array_position(features.indices, at)) - 1), 0D)"
    dense_vector = expr(
        f"transform(sequence(0, {len(get_feature_names(df)) - 1}), at -> {element_sql})"
    )
    return df.withColumn("features", dense_vector).withMetadata(
        "features", df.schema["features"].metadata
    )


def get_feature_names(df: DataFrame) -> tuple[str, ...]:
    """Return the feature names from the ``features`` column metadata, in vector order."""
    return tuple(df.schema["features"].metadata["names"])


def _nonzero_index_sql(name: str, dtype: str, index: int) -> str:
    value_sql = (
        f"nanvl(double({quoted(name)}), 0D)"
        if dtype in ("double", "float")
        else f"double({quoted(name)})"
    )
    return f"IF({value_sql} != 0, {index}, -1)"


def _finite_value_sql(name: str, dtype: str) -> str:
    value_sql = f"coalesce(double({quoted(name)}), 0D)"
    if dtype in ("double", "float"):
        return f"greatest(least(nanvl({value_sql}, 0D), {MAX_FEATURE_VALUE}), -{MAX_FEATURE_VALUE})"
    return value_sql
