"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Documents are hash-partitioned into leaf runs with one entry per digest, so the tree does not depend on the
input partitioning. In each round, runs whose numbers differ only in the next digit are shuffled to the
lowest-numbered one, as in a binomial reduction. There they are merged in digest order, and entries with equal
keys are reduced to the best-ranked document. Runs are split into digest ranges that merge in parallel, so even
the root spans multiple tasks, and no merge sees more than ``fan_in`` entries per text, however many duplicates
it has.

Two entries are equal only if both the SHA-256 and an independent secondary hash (``witness``) match. As a final
collision check, the texts in every duplicate group are compared byte for byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from funnelcast.llm.documents import (
    WHITESPACE_PATTERN,
    deduplicate_by_id,
    text_or_empty,
    exclude_ids,
)
from funnelcast.operators.skew import lookup_join, filter_by_keys
from funnelcast.runtime import checkpoint, checkpoint_to_parquet

ENTRY_KEY = ("digest", "witness")

# Length in bytes of the digest prefix used to split runs into ranges.
RANGE_BYTES = 3


def normalized_text() -> Column:
    """Return the text with all ASCII whitespace removed. Documents are duplicates when this value is identical."""
    return regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "").alias("normalised")


def _aggregate_entries(entries: DataFrame, *place: str) -> DataFrame:
    return entries.groupBy(*place, *ENTRY_KEY).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )


def merge_round(runs: DataFrame, stride: int) -> DataFrame:
    """Merge each group of ``stride`` consecutive runs into its first run, keeping the minimum ``best`` per key."""
    target_run = col("run") - col("run") % stride
    reassigned = runs.withColumns(
        {"run": target_run, "digest_range": substring("digest", 1, RANGE_BYTES)}
    )
    sorted_runs = reassigned.repartition("run", "digest_range").sortWithinPartitions(
        "run", "digest_range", *ENTRY_KEY
    )
    return _aggregate_entries(sorted_runs, "run", "digest_range").drop("digest_range")


def tree_merge(entries: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """Merge entries into the root run, with the minimum ``best`` and total ``copies`` per ``ENTRY_KEY``."""
    runs = _aggregate_entries(
        entries.withColumn("run", pmod(xxhash64("best"), fan_in**rounds)), "run"
    )
    for level in range(1, rounds + 1):
        runs = merge_round(runs, fan_in**level)
    return runs.drop("run")


def _entry_key() -> dict[str, Column]:
    """Return the ``digest`` and ``witness`` hash expressions for the ``normalised`` column."""
    digest = unhex(sha2("normalised", 256))
    return {
        "digest": digest,
        "witness": xxhash64(octet_length("normalised"), "normalised"),
    }


def _check_hash_collisions(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise if different texts were merged. Each group is reduced to its min and max text before the shuffle.

    Group members are looked up by ``text_hash``; false positives from collisions on that hash are harmless.
    """
    candidates = filter_by_keys(
        texts, checkpoint(duplicates.select("text_hash").distinct())
    ).withColumns(_entry_key())
    texts_differ = (F.min("normalised") != F.max("normalised")).alias("differs")
    if (
        collision := candidates.groupBy(*ENTRY_KEY)
        .agg(texts_differ)
        .filter("differs")
        .first()
    ):
        raise ValueError(f"different texts share the digest {collision.digest.hex()}")


def find_exact_duplicates(
    documents: DataFrame, fan_in: int = 4, rounds: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256`` for every row.

    Each duplicate group keeps the document with the most code points before normalisation, breaking ties by
    smallest id, with null ids last. Null, empty and blank texts form one group, and texts are compared in full
    regardless of length. Identical rows each count towards ``group_size`` and get the same result. Extra
    columns are ignored, and empty input produces empty output.
    """
    rank = struct(
        (-length(text_or_empty())).alias("brevity"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    texts = documents.select(
        rank.alias("rank"), xxhash64("text").alias("text_hash"), normalized_text()
    )
    entries = checkpoint_to_parquet(
        texts.withColumns(_entry_key()).drop("normalised"), "digests"
    )
    root_run = tree_merge(
        entries.select(*ENTRY_KEY, col("rank").alias("best"), lit(1).alias("copies")),
        fan_in,
        rounds,
    )
    joined = checkpoint_to_parquet(
        lookup_join(
            entries,
            checkpoint_to_parquet(root_run.filter("copies > 1"), "copy-groups"),
            ENTRY_KEY,
        ),
        "copies",
    )
    _check_hash_collisions(texts, joined.filter("copies > 1"))
    best_rank = coalesce("best", "rank")
    return joined.select(
        "rank.doc_id",
        best_rank.doc_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        best_rank.eqNullSafe(col("rank")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns.

    Rows are first deduplicated by id, keeping the longest. Rows with a null id cannot be excluded by id, so are kept.
    """
    documents = deduplicate_by_id(documents)
    return exclude_ids(documents, find_exact_duplicates(documents).filter("NOT kept"))
