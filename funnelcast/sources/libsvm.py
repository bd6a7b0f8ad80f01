"""Export of sparse vectors in LIBSVM format, which most other tree-based learners can read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    split,
    struct,
    substring_index,
    transform,
    zip_with,
)

from funnelcast.operators.columns import get_feature_names
from funnelcast.sources import files

FEATURE_NAMES_FILE = "_features.json"


def write_libsvm(
    vectors: DataFrame, path: str, label_col: str, *partition_cols: str
) -> DataFrame:
    """Write sparse vectors to a new directory as lines like ``1 3:0.5 17:2.0``, with a sidecar file of feature names.

    Feature indices are 1-based in the output, and values keep full precision. Returns ``partition_cols``, ``label``
    and ``features`` read back from the written files.
    """
    spark = vectors.sparkSession
    feature_names = get_feature_names(vectors)
    pairs = zip_with(
        "features.indices",
        "features.values",
        lambda index, value: concat_ws(":", index + 1, value),
    )
    lines = vectors.select(
        concat_ws(" ", col(label_col).cast("string"), pairs).alias("value"),
        *partition_cols,
    )
    lines.write.partitionBy(*partition_cols).text(path)
    files.write_json(spark, f"{path}/{FEATURE_NAMES_FILE}", feature_names)

    tokens_df = (
        spark.read.schema(lines.schema)
        .text(path)
        .withColumn("words", split("value", " "))
    )
    feature_tokens = F.slice("words", 2, len(feature_names))
    features = struct(
        transform(
            feature_tokens, lambda token: substring_index(token, ":", 1).cast("int") - 1
        ).alias("indices"),
        transform(
            feature_tokens, lambda token: substring_index(token, ":", -1).cast("double")
        ).alias("values"),
    )
    parsed_label = col("words")[0].cast("int").alias("label")
    return tokens_df.select(
        *partition_cols,
        parsed_label,
        features.alias("features", metadata={"names": feature_names}),
    )
