"""Near-duplicate detection on 64-bit SimHash fingerprints, using a self-join of binary tries.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their paths, and prunes
a pair as soon as it exceeds the maximum distance. The remaining pairs of leaves are the matches.

Almost nothing can be pruned near the root of a single trie, so distributing it would mean sending each
subtree to thousands of others. But if the bits are split into ``max_distance + 1`` blocks, every match
agrees exactly on at least one block (pigeonhole principle). So there is one trie per block, with that
block's bits as its top levels, which must match exactly, and each subtree below is self-joined within
one task. A subtree that is too large for a task is split recursively in the same way. No match is missed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    xxhash64,
)
from xxhash import xxh64_digest, xxh64_intdigest

from funnelcast.llm.batches import prepare_text_workers
from funnelcast.llm.components import UnionFind, with_component_ids
from funnelcast.llm.documents import deduplicate_by_id, text_or_empty, exclude_ids
from funnelcast.operators.frames import union_all
from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import checkpoint, get_shuffle_partitions

FINGERPRINT_BITS = 64
HASH_SEED = 42

# These bound task memory regardless of text length or trie density.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
NODE_PAIR_BATCH_SIZE = 250_000

# A subtree is keyed by the mask of its prefix bits and the values of those bits.
SUBTREE_KEY = ("fixed", "path")


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``subtree_rows`` only controls task size and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 3
    subtree_rows: int = 100_000


DEFAULT_SIMHASH_SETTINGS = SimHashSettings()


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed integer, by bitwise majority vote over its shingle hashes."""
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    carryover = []
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        words = carryover + chunk[0].lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles = num_shingles + len(hashes)
        carryover = words[len(hashes) :]
    if carryover and not num_shingles:
        return int.from_bytes(
            xxh64_digest(b" ".join(carryover), HASH_SEED), signed=True
        )
    return int.from_bytes(np.packbits(2 * votes > num_shingles).tobytes(), signed=True)


def fingerprint(spark: SparkSession, shingle_words: int) -> Column:
    """Return the SimHash of the ``text`` column as a long."""
    prepare_text_workers(spark)

    @arrow_udf("long")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhashes(text_or_empty().cast("binary"))


def trie_self_join(
    codes: np.ndarray, is_trie_start: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs of codes in the same trie that differ in at most ``max_distance`` bits.

    ``codes`` concatenates several tries, each as distinct ascending integers, and ``is_trie_start`` marks the
    first row of each. A node is a run of rows with a common bit prefix, identified by its first row.
    """
    rows = np.arange(len(codes), dtype=np.int32)
    is_node_start = is_trie_start.copy()
    branches = []
    is_leaf = []
    for depth in range(FINGERPRINT_BITS + 1):
        is_leaf.append(np.append(is_node_start[1:], True))
        if is_node_start.all():
            break
        bit = (codes >> np.uint64(FINGERPRINT_BITS - 1 - depth)) & np.uint64(1)
        second_children = 1 + np.flatnonzero((bit[1:] > bit[:-1]) & ~is_node_start[1:])
        branches.append(np.full(len(codes), -1, np.int32))
        branches[depth][
            np.maximum.accumulate(rows * is_node_start)[second_children]
        ] = second_children
        is_node_start[second_children] = True

    roots = rows[is_trie_start]
    stack = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while stack:
        depth, left, right, distances = stack.pop()
        # Once neither node branches any further, compare the remaining bits in one step.
        both_leaves = is_leaf[depth][left] & is_leaf[depth][right]
        leaves = left[both_leaves], right[both_leaves]
        is_match = (leaves[0] != leaves[1]) & (
            np.bitwise_count(codes[leaves[0]] ^ codes[leaves[1]]) <= max_distance
        )
        yield leaves[0][is_match], leaves[1][is_match]
        if both_leaves.all():
            continue

        left = left[~both_leaves]
        right = right[~both_leaves]
        distances = distances[~both_leaves]
        left_branch = branches[depth][left]
        right_branch = branches[depth][right]
        left = np.concatenate([left, left, left_branch, left_branch])
        right = np.concatenate([right, right_branch, right, right_branch])
        is_valid = (left >= 0) & (left <= right)
        left, right = left[is_valid], right[is_valid]
        bit_diff = (
            (codes[left] ^ codes[right]) >> np.uint64(FINGERPRINT_BITS - 1 - depth)
        ).astype(np.uint8) & 1
        distances = np.tile(distances, 4)[is_valid] + bit_diff
        candidates = np.flatnonzero(distances <= max_distance)
        for start in range(0, len(candidates), NODE_PAIR_BATCH_SIZE):
            batch = candidates[start : start + NODE_PAIR_BATCH_SIZE]
            stack.append((depth + 1, left[batch], right[batch], distances[batch]))


def _next_block_masks(fixed_mask: int, max_distance: int) -> list[int]:
    """Split the free bits into ``max_distance + 1`` blocks and return ``fixed_mask`` plus each, as signed longs."""
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not (fixed_mask >> bit) & 1]
    blocks = (free_bits[start :: max_distance + 1] for start in range(max_distance + 1))
    return [
        fixed_mask
        | sum(1 << bit if bit < FINGERPRINT_BITS - 1 else -1 << bit for bit in block)
        for block in blocks
    ]


def _assign_subtrees(
    nodes: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, int]:
    """Return one row per fingerprint and subtree containing it, and an upper bound on the row count."""
    num_blocks = settings.max_distance + 1
    # Any larger subtree has a free bit for every block, so splitting it makes progress.
    size_limit = max(settings.subtree_rows, 2**num_blocks)
    rows, masks, assigned_dfs, max_rows = (
        nodes.withColumn("fixed", lit(0).cast("long")),
        [0],
        [],
        num_blocks * nodes.count(),
    )
    while True:
        blocks_sql = {
            mask: ", ".join(
                f"{block}L" for block in _next_block_masks(mask, num_blocks - 1)
            )
            for mask in masks
        }
        child_masks = expr(
            f"map({', '.join(f'{mask}L, array({literals})' for mask, literals in blocks_sql.items())})[fixed]"
        )
        rows = rows.select("node", explode(child_masks).alias("fixed")).withColumn(
            "path", expr("node & fixed")
        )
        oversized = checkpoint(
            rows.groupBy(*SUBTREE_KEY).count().filter(col("count") > size_limit)
        )
        counts_by_mask = dict(oversized.groupBy("fixed").sum("count").collect())
        if not counts_by_mask:
            return union_all([*assigned_dfs, rows]), max_rows
        assigned_dfs.append(
            size_aware_join(
                rows, oversized.select(*SUBTREE_KEY), SUBTREE_KEY, "left_anti"
            )
        )
        rows = checkpoint(
            size_aware_join(
                rows, oversized.select(*SUBTREE_KEY), SUBTREE_KEY, "left_semi"
            )
        )
        masks, max_rows = list(counts_by_mask), max_rows + num_blocks * sum(
            counts_by_mask.values()
        )


def find_hamming_links(
    nodes: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Return edges (``node``, ``other``) between the distinct long fingerprints in the ``node`` column.

    The input should be checkpointed. The edges give the same connected components as all pairs within
    ``max_distance`` bits, but each task first reduces its pairs to a spanning forest, so the edge count
    scales with the number of fingerprints rather than the number of pairs.
    """
    spark = nodes.sparkSession
    prepare_text_workers(spark)
    rows, max_rows = _assign_subtrees(nodes, settings)

    def join_tries(bucket: pa.Table) -> pa.Table:
        fixed, path, node = (bucket[name].to_numpy() for name in (*SUBTREE_KEY, "node"))
        order = np.lexsort([node.view(np.uint64), path, fixed])
        fixed = fixed[order]
        path = path[order]
        node = node[order]
        is_trie_start = np.append(
            True, (fixed[1:] != fixed[:-1]) | (path[1:] != path[:-1])
        )
        union_find = UnionFind(len(node))
        for left, right in trie_self_join(
            node.view(np.uint64), is_trie_start, settings.max_distance
        ):
            union_find.link(left, right)
        is_non_root = node != node[union_find.roots]
        return pa.table(
            {"node": node[is_non_root], "other": node[union_find.roots[is_non_root]]}
        )

    num_buckets = max(get_shuffle_partitions(spark), max_rows // settings.subtree_rows)
    bucketed = rows.withColumn("share", pmod(xxhash64(*SUBTREE_KEY), num_buckets))
    return bucketed.groupBy("share").applyInArrow(join_tries, "node long, other long")


def find_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the component's minimum id).

    Shingles are word n-grams over the whole text, with A-Z lowercased and repeats included; a text shorter
    than one n-gram is a single shingle. A null or blank text has fingerprint 0, which matches like any other.
    Exact duplicates share one trie leaf. Each row is fingerprinted from its own text, even if its id is
    duplicated, and null ids are ignored when choosing ``component_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    fingerprint_col = fingerprint(documents.sparkSession, settings.shingle_words)
    fingerprints = checkpoint(documents.select("doc_id", fingerprint_col.alias("node")))
    edges = find_hamming_links(
        checkpoint(fingerprints.select("node").distinct()), settings
    )
    hex_digits = lpad(lower(F.hex("node")), FINGERPRINT_BITS // 4, "0")
    return with_component_ids(fingerprints, edges, "doc_id").select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, with all its columns.

    Rows are first deduplicated by id, keeping the longest. Rows with a null id cannot be referenced and are kept.
    """
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        find_near_duplicates(documents, settings).filter("doc_id != component_id"),
    )
