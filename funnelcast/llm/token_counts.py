"""Compute exact token counts of whole texts without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from funnelcast.llm.batches import prepare_text_workers
from funnelcast.llm.documents import to_valid_utf8
from funnelcast.llm.tokenizer import load_encoder


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return the number of tokens in ``text``, or 0 for null. ``tokenizer_path`` must exist on every node.

    Texts are encoded in batches balanced by byte size, and only the lengths are returned to the JVM. Long
    texts are split into segments at safe boundaries; a text without any safe boundary is encoded whole.
    """
    prepare_text_workers(spark)

    @arrow_udf("long")
    def token_lengths(texts: pa.Array) -> pa.Array:
        return pa.array(load_encoder(tokenizer_path).lengths(texts))

    return token_lengths(to_valid_utf8(text))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for the ``text`` column, replacing columns with those names.

    All rows are preserved, including duplicates, and no other column is used. A null text is treated as empty,
    and malformed UTF-8 is encoded as U+FFFD. Empty input produces empty output.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    n_tokens = token_count(documents.sparkSession, "text", tokenizer_path)
    with_counts = documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
    return with_counts.withColumn("over_limit", col("n_tokens") > max_tokens)
