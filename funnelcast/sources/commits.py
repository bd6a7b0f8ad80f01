"""Parquet tables with incremental, exactly-once batch commits.

Each commit is a regular Spark write to its own directory, ``commit=NUMBER-KIND-TAG``, and becomes visible
only once Spark has written its ``_SUCCESS`` marker. An interrupted write therefore leaves the last committed
state intact, and a batch whose tag is already committed is skipped. Commits are never overwritten or deleted,
so previously read DataFrames stay valid. Concurrent writers are not supported.

Tables that support lookups by key, usually the user ID, partition each commit by a hash bucket of that key.
The bucket count scales with each commit's size, so a small batch is written without a shuffle, and a lookup
of a few keys reads only a few of a large commit's partitions. A large batch is written twice, first to
measure its size, unless the caller passes a reasonable estimate as ``expected_bytes``.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from funnelcast.operators.skew import filter_by_keys
from funnelcast.sources import files

FOLDER = re.compile(r"commit=(\d+)-(full|delta|compacted)-([\w.-]+)")
BUCKET = "key_bucket"
LAYOUT_FILE = "_layout.json"

BUCKET_BYTES_SETTING = "spark.funnelcast.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 * 2**20

# Limits the number of bucket IDs that a lookup collects to the driver.
MAX_BUCKETS = 2**16

# Once a read would have to merge this many commits, the newest ones are compacted into one.
MAX_LIVE_COMMITS = 16


class Commit(NamedTuple):
    """A completed write that supersedes earlier commits numbered ``since`` or higher.

    ``filled`` holds the IDs of the non-empty buckets, the only ones that exist on disk.
    """

    number: int
    kind: str
    tag: str
    path: str
    size: int
    filled: frozenset[int]
    buckets: int
    since: int
    schema: dict


class CommitLog:
    """Log of the completed writes under ``path``. ``schema`` defaults to that of the latest commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        bucket_key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.bucket_key = bucket_key
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._finished: dict[int, Commit] = {}
        self._last_number = 0

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return any(commit.tag == tag for commit in self.commits())

    def commits(self) -> list[Commit]:
        """Return completed commits, oldest first, from one directory listing. Their metadata is cached."""
        for match in filter(
            None, map(FOLDER.fullmatch, files.children(self.spark, self.path))
        ):
            if int(match[1]) not in self._finished:
                self._look_into(match)
        return sorted(self._finished.values())

    def _look_into(self, folder: re.Match) -> None:
        number = int(folder[1])
        path = f"{self.path}/{folder[0]}"
        self._last_number = max(self._last_number, number)
        if "_SUCCESS" in (names := files.children(self.spark, path)):
            bucket_ids = frozenset(
                int(name.partition("=")[2]) for name in names if name.startswith(BUCKET)
            )
            layout = files.read_json(self.spark, f"{self.path}/_{number}{LAYOUT_FILE}")
            size = files.size(self.spark, path)
            self._finished[number] = Commit(
                number, folder[2], folder[3], path, size, bucket_ids, **layout
            )

    def _bucket_count(self, size: int) -> int:
        """Return a power-of-two bucket count, so a key's bucket ID maps to any smaller count by modulo."""
        min_buckets = math.ceil(
            size
            / int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
        )
        return (
            min(MAX_BUCKETS, 1 << max(0, min_buckets - 1).bit_length())
            if self.bucket_key
            else 1
        )

    def _bucket(self, num_buckets: int) -> Column:
        """Return the bucket ID. Keys are hashed as strings so that equal numbers of different types share a bucket."""
        return pmod(xxhash64(col(self.bucket_key).cast("string")), num_buckets).cast(
            "int"
        )

    def _commit(
        self, rows: DataFrame, kind: str, tag: str, expected_bytes: int = 0
    ) -> list[Commit]:
        """Write a batch idempotently, rebucket it if its buckets are oversized, and return the active commits."""
        commits = self.commits()
        if not any(commit.tag == tag for commit in commits):
            since = 0 if kind == "full" else self._last_number + 1
            buckets = self._bucket_count(expected_bytes)
            commits.append(
                self._write(rows, kind, tag, since, buckets if buckets > 2 else 1)
            )
        last = commits[-1]
        if (
            last.kind != "compacted"
            and (buckets := self._bucket_count(last.size)) > 2 * last.buckets
        ):
            commits.append(
                self._write(
                    self._scan([last]).drop("commit"),
                    "compacted",
                    last.tag,
                    last.since,
                    buckets,
                )
            )
        return _get_active_commits(commits)

    def _write(
        self, rows: DataFrame, kind: str, tag: str, since: int, buckets: int = 1
    ) -> Commit:
        number = self._last_number + 1
        if not (folder := FOLDER.fullmatch(f"commit={number:09d}-{kind}-{tag}")):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-', not {tag!r}"
            )
        layout = {"schema": rows.schema.jsonValue(), "buckets": buckets, "since": since}
        files.write_json(self.spark, f"{self.path}/_{number}{LAYOUT_FILE}", layout)
        if kind == "compacted" or buckets > 1:
            rows = rows.withColumn(BUCKET, self._bucket(buckets)).hint(
                "rebalance", BUCKET
            )
        else:
            rows = rows.withColumn(BUCKET, lit(0))
        writer = rows.write.partitionBy(BUCKET).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{folder[0]}")
        self._look_into(folder)
        return self._finished[number]

    def _scan(
        self, commits: Sequence[Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read ``commits`` with a ``commit`` number column, pruning to the buckets of ``keys_df`` if given."""
        if self._declared is None and not self._finished:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        max_buckets = max((commit.buckets for commit in commits), default=1)
        bucket_ids = range(max_buckets)
        if keys_df is not None and max_buckets > 1:
            (bucket_ids,) = keys_df.agg(collect_set(self._bucket(max_buckets))).first()
        paths = [
            f"{commit.path}/{BUCKET}={bucket}"
            for commit in commits
            for bucket in commit.filled
            & {bucket_id % commit.buckets for bucket_id in bucket_ids}
        ]
        schema = StructType(
            [
                *(
                    self._declared
                    or StructType.fromJson(max(self._finished.values()).schema)
                )
            ]
        )
        reader = self.spark.read.schema(
            schema.add("commit", "string").add(BUCKET, "integer")
        )
        rows = (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )
        return rows.withColumn(
            "commit", substring_index("commit", "-", 1).cast("int")
        ).drop(BUCKET)

    def _lookup(self, commits: Sequence[Commit], keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df``. Shuffling data that fits in one bucket is cheaper than sizing the keys."""
        rows = self._scan(commits, keys_df)
        is_small = self._bucket_count(sum(commit.size for commit in commits)) == 1
        return (
            rows.join(keys_df, keys_df.columns, "semi")
            if is_small
            else filter_by_keys(rows, keys_df)
        )


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded by a later one."""
    active = []
    for commit in commits:
        while active and active[-1].number >= commit.since:
            active.pop()
        active.append(commit)
    return active


class AppendTable(CommitLog):
    """An append-only table. Lookups require a ``bucket_key``."""

    def append(self, rows: DataFrame, tag: str, expected_bytes: int = 0) -> None:
        """Append ``rows``, unless ``tag`` is already committed."""
        self._commit(rows, "delta", tag, expected_bytes)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan(_get_active_commits(self.commits())).drop("commit")

    def lookup(self, keys_df: DataFrame, without: str | None = None) -> DataFrame:
        """Return the rows matching the distinct keys in ``keys_df``, excluding commits tagged ``without``."""
        commits = [
            commit
            for commit in _get_active_commits(self.commits())
            if commit.tag != without
        ]
        return self._lookup(commits, keys_df).drop("commit")


class KeyedTable(CommitLog):
    """A table with the non-null primary key ``keys``, bucketed by the first key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema, keys[0])
        self.keys = list(keys)

    def replace(self, rows: DataFrame, tag: str, expected_bytes: int = 0) -> None:
        """Replace the table's contents with ``rows``, unless ``tag`` is already committed."""
        self._commit(rows, "full", tag, expected_bytes)

    def upsert(self, rows: DataFrame, tag: str, expected_bytes: int = 0) -> None:
        """Upsert one row per key as a delta commit, unless ``tag`` is already committed.

        Compaction starts at the oldest commit no larger than all newer ones combined, or else merges the last two,
        so large commits are rarely rewritten.
        """
        active = self._commit(rows, "delta", tag, expected_bytes)
        if len(active) >= MAX_LIVE_COMMITS:
            sizes = [commit.size for commit in active]
            start = next(
                (i for i in range(len(active) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
                len(active) - 2,
            )
            merged = self._newest(self._scan(active[start:]))
            buckets = self._bucket_count(sum(sizes[start:]))
            self._write(
                merged,
                "compacted",
                f"through-{active[-1].number}",
                active[start].since,
                buckets,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Columns that were absent when a row was written are null."""
        active = _get_active_commits(self.commits())
        base_df = self._scan(active[:1]).drop("commit")
        if len(active) < 2:
            return base_df
        changes_df = self._scan(active[1:])
        latest_df = (
            self._newest(changes_df) if len(active) > 2 else changes_df.drop("commit")
        )
        return latest_df.unionByName(
            base_df.join(changes_df.select(*self.keys), self.keys, "anti")
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching the distinct keys in ``keys_df``, which must include the first key column."""
        return self._newest(self._lookup(_get_active_commits(self.commits()), keys_df))

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit"))
        )
        return (
            rows.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_age", "commit")
        )
