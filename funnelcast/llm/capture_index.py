"""A two-level index from URLs to captures.

Captures are sorted by SURT key, which starts with the reversed host so that a site's pages are contiguous,
and written as lines in independently compressed blocks. Each shard has a sparse index (its ``directory``) with
the first key, offset and length of every block. A lookup binary-searches that index and reads only the blocks
that may contain its key. A small manifest, written last, lists the shards and their key ranges.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    reverse,
    split,
    struct,
    substring,
    to_json,
    xxhash64,
)

from funnelcast.llm.documents import to_valid_utf8
from funnelcast.llm.task_files import (
    AtomicFileWriter,
    TaskFolder,
    gunzip_member,
    gzip_member,
)
from funnelcast.runtime import ship_package, get_shuffle_partitions
from funnelcast.sources import files

MANIFEST = "manifest.json"
BLOCK_LINES = 1000
SHARD_LINES = 5_000_000

# The manifest is broadcast to every task. Capping the shard count (shards grow instead) and truncating each
# shard's first and last key keeps it under 40 MB, regardless of the number and length of URLs.
MAX_SHARDS = 2**15
BOUND_CHARS = 128

# Skips the scheme, userinfo, "www." and default port; captures the host, the port, and the path and query.
URL_PARTS = (
    r"(?is)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?"
    r"([^/?#:]*)(?::(?:80|443)(?![^/?#]))?([^/?#]*)/?([^#]*)"
)
MISSING_URL = "about:blank"


class Shard(NamedTuple):
    """A shard's min and max key prefixes, block file and sparse index file."""

    first_key: str
    last_key: str
    blocks: str
    directory: str


def sanitize_target_uri(url: Column) -> Column:
    """Convert the URL to valid UTF-8 and percent-encode whitespace so it is safe in a header or index line."""
    url = to_valid_utf8(url)
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(nullif(url, lit("")), lit(MISSING_URL))


def to_surt_key(url: Column) -> Column:
    """Convert a URL to its SURT key, e.g. ``https://www.Example.com/a?b#c`` to ``com,example)/a?b``."""
    host, port, path_and_query = (
        regexp_extract(sanitize_target_uri(url), URL_PARTS, group)
        for group in (1, 2, 3)
    )
    return concat(
        array_join(reverse(split(lower(host), r"\.")), ","),
        port,
        lit(")/"),
        path_and_query,
    )


def _write_shard(
    folder: TaskFolder, entries: Iterable[tuple[str, str]], block_lines: int
) -> Shard | None:
    block_writer, block_index = None, []
    for block in batched(entries, block_lines):
        block_writer = block_writer or AtomicFileWriter(folder)
        compressed_block = gzip_member(
            "".join(f"{key} {capture}\n" for key, capture in block).encode(), 6
        )
        block_index.append(
            (block[0][0], block_writer.append(compressed_block), len(compressed_block))
        )
        last_key = block[-1][0]
    if not block_writer:
        return None
    index_writer = AtomicFileWriter(folder)
    index_writer.append(
        "".join(
            f"{key} {offset} {length}\n" for key, offset, length in block_index
        ).encode()
    )
    key_range = block_index[0][0][:BOUND_CHARS], last_key[:BOUND_CHARS]
    return Shard(
        *key_range, block_writer.publish(".cdx.gz"), index_writer.publish(".idx")
    )


def search_shard(
    folder: TaskFolder, shard: Shard, keys: Iterable[str]
) -> Iterator[list[bytes]]:
    """Yield the captures matching ``keys``, one list per block, reading only blocks that may contain them."""
    block_index = [
        line.split(b" ") for line in folder.read(shard.directory).split(b"\n")[:-1]
    ]
    first_keys = [entry[0] for entry in block_index]
    lookup_keys = {key.encode() for key in keys}
    block_ranges = (
        range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key))
        for key in lookup_keys
    )
    for block_id in sorted(
        {block_id for block_range in block_ranges for block_id in block_range}
    ):
        _, offset, length = block_index[block_id]
        lines = gunzip_member(
            folder.read(shard.blocks, int(offset), int(length))
        ).split(b"\n")
        yield [
            capture
            for key, _, capture in (line.partition(b" ") for line in lines)
            if key in lookup_keys
        ]


@dataclass(frozen=True)
class CaptureIndex:
    """A URL index stored at ``location``. Indexed rows follow ``schema``, which includes a ``url`` column."""

    location: str
    schema: str
    shards: tuple[Shard, ...]

    @classmethod
    def build(
        cls, captures_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> "CaptureIndex":
        """Build an index over a materialized table. Captures of a hot URL are spread across several shards."""
        spark = captures_df.sparkSession
        ship_package(spark)
        location = files.qualify_path(spark, folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (
                entry for batch in batches for entry in zip(*batch.to_pydict().values())
            )
            if shard := _write_shard(TaskFolder(location), entries, block_lines):
                yield pa.RecordBatch.from_pylist([shard._asdict()])

        entries_df = captures_df.select(
            to_surt_key(col("url")).alias("key"), to_json(struct("*")).alias("capture")
        )
        num_shards = min(
            MAX_SHARDS,
            max(get_shuffle_partitions(spark), captures_df.count() // SHARD_LINES),
        )
        sorted_df = entries_df.repartitionByRange(
            num_shards, "key", xxhash64("capture")
        ).sortWithinPartitions("key", "capture")
        shard_rows = sorted_df.mapInArrow(
            write_partition, ", ".join(f"{name} string" for name in Shard._fields)
        ).collect()
        manifest = {
            "schema": captures_df.schema.toNullable().toDDL(),
            "shards": sorted(map(tuple, shard_rows)),
        }
        files.write_json(spark, f"{location}/{MANIFEST}", manifest)
        return cls.open(spark, location)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CaptureIndex":
        """Load a completed index from its manifest."""
        manifest = files.read_json(spark, f"{folder}/{MANIFEST}")
        return cls(
            files.qualify_path(spark, folder),
            manifest["schema"],
            tuple(map(Shard._make, manifest["shards"])),
        )

    def lookup(self, urls_df: DataFrame) -> DataFrame:
        """Return each capture whose SURT key matches that of a ``url`` in ``urls_df``, exactly once."""
        spark = urls_df.sparkSession
        location = self.location
        ship_package(spark)
        broadcast_shards = spark.sparkContext.broadcast(self.shards)

        @arrow_udf("array<int>")
        def find_candidate_shards(keys: pa.Array) -> pa.Array:
            first_keys = [shard.first_key for shard in broadcast_shards.value]
            last_keys = [shard.last_key for shard in broadcast_shards.value]
            shard_ids = [
                list(range(bisect_left(last_keys, key), bisect_right(first_keys, key)))
                for key in keys.to_pylist()
            ]
            return pa.array(shard_ids, pa.list_(pa.int32()))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id in batch["shard"].unique():
                    keys = (
                        batch["key"]
                        .filter(pc.equal(batch["shard"], shard_id))
                        .to_pylist()
                    )
                    for matches in search_shard(
                        TaskFolder(location),
                        broadcast_shards.value[shard_id.as_py()],
                        keys,
                    ):
                        yield pa.record_batch(
                            {"capture": pa.array(matches, pa.string())}
                        )

        return (
            urls_df.select(to_surt_key(col("url")).alias("key"))
            .distinct()
            .withColumn(
                "shard",
                explode(find_candidate_shards(substring("key", 1, BOUND_CHARS))),
            )
            .repartitionById(max(1, len(self.shards)), "shard")
            .sortWithinPartitions("shard", "key")
            .mapInArrow(search_partition, "capture string")
            .select(inline(array(from_json("capture", self.schema))))
        )
