"""Shared helpers for operators on document tables (``doc_id``, ``text``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from funnelcast.operators.frames import quoted
from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import checkpoint

# Only the six ASCII whitespace characters count as word separators.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8, which Parquet and Arrow do not reject, with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "spare".ljust(1 + max(map(len, df.columns)), "_")


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the longest text. All rows with a null id are kept.

    Only rows with duplicate ids are shuffled, and they are partially aggregated before the shuffle.
    """
    counts = (
        documents.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(count("*").alias("rows"))
    )
    duplicate_ids = checkpoint(counts.filter("rows > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    longest = max_by(struct("*"), struct(length(text_or_empty()), to_json(struct("*"))))
    deduplicated = (
        size_aware_join(documents, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(longest.alias("best"))
    )
    return exclude_ids(documents, duplicate_ids).unionByName(
        deduplicated.select("best.*")
    )


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_ids``, which must not contain duplicate ids."""
    remaining = size_aware_join(
        documents,
        checkpoint(excluded_ids.select("doc_id").dropna()),
        ["doc_id"],
        "left_anti",
    )
    return remaining.select(*map(quoted, documents.columns))
