"""Read and write web pages as WARC 1.1 archives, with a capture index for random access.

Each record is a separate gzip member. Payloads are deduplicated: among pages with the same payload, the one
with the smallest id gets a response record, and the others get revisit records that refer to it. The index
stores the location of each record and its payload, so either can be fetched with a single range read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from funnelcast.llm.batches import prepare_text_workers
from funnelcast.llm.capture_index import BLOCK_LINES, CaptureIndex, sanitize_target_uri
from funnelcast.llm.task_files import (
    AtomicFileWriter,
    TaskFolder,
    gunzip_member,
    gzip_member,
)
from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import get_shuffle_partitions, checkpoint_to_parquet
from funnelcast.sources import files

INDEX_FOLDER = "index"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

# Requested records that start in the same archive extent of this size are fetched in a single read.
EXTENT_BYTES = 2**20
ROWS_PER_BATCH = 256

WRITE_RESULT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "shared": pa.string(),
        "is_revisit": pa.bool_(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Payloads under ``min_revisit_bytes`` are not deduplicated. Tasks roll over to a new file after ``archive_bytes``."""

    min_revisit_bytes: int = 0
    archive_bytes: int = 256 * 2**20
    compression_level: int = 3
    block_lines: int = BLOCK_LINES


DEFAULT_ARCHIVE_SETTINGS = ArchiveSettings()


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    digest = _base32(bytes.fromhex(page["sha1"]))
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed record into its WARC header fields and HTTP body."""
    header, _, rest = gunzip_member(member).partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return (
        fields,
        rest[rest.index(BLANK_LINE) + len(BLANK_LINE) : int(fields["Content-Length"])],
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch[start : start + ROWS_PER_BATCH].to_pylist()


def _write_archive(
    pages: Iterator[dict], folder: TaskFolder, date: str, settings: ArchiveSettings
) -> pa.RecordBatch | None:
    """Write pages until the archive is full. Return their record locations, or None if no pages remain."""
    writer, captures = None, []
    for page in pages:
        writer = writer or AtomicFileWriter(folder)
        member = gzip_member(_serialize_record(page, date), settings.compression_level)
        captures.append(
            (
                page["url"],
                page["shared"],
                bool(page["original"]),
                writer.append(member),
                len(member),
            )
        )
        if writer.size >= settings.archive_bytes:
            break
    if not writer:
        return None
    filenames = pa.repeat(writer.publish(".warc.gz"), len(captures))
    return pa.record_batch(
        list(zip(*captures)), schema=WRITE_RESULT_SCHEMA
    ).append_column("file", filenames)


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = DEFAULT_ARCHIVE_SETTINGS,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``folder`` and build the capture index.

    ``captured_at`` sets the record date and defaults to now. Null html becomes an empty payload, and a null or
    empty URL becomes ``about:blank``. Payloads are never truncated. Duplicate rows each get a record, and rows
    with the same id and payload as a response are also written as responses. Null ids sort last. Extra
    columns are ignored, and empty input produces an index with no archives.
    """
    spark = pages.sparkSession
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    prepare_text_workers(spark)
    base_path = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        sanitize_target_uri(col("url")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.min(struct(isnull("page_id"), "page_id", "url")).alias("first"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .select(
            "sha1",
            col("sha1").alias("shared"),
            struct("first.page_id", "first.url").alias("original"),
        )
    )
    is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
    records = size_aware_join(
        hashed_pages, checkpoint_to_parquet(originals, "originals"), ["sha1"]
    )
    records = records.withColumn("original", when(is_revisit, col("original")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = _rows(batches)
        while (
            result := _write_archive(remaining, TaskFolder(base_path), date, settings)
        ) is not None:
            yield result

    captures = checkpoint_to_parquet(
        records.mapInArrow(
            write_partition,
            from_arrow_schema(WRITE_RESULT_SCHEMA).add("file", "string"),
        ),
        "captures",
    )
    responses_by_digest = captures.where(
        "shared IS NOT NULL AND NOT is_revisit"
    ).groupBy("shared")
    payload_locations = checkpoint_to_parquet(
        responses_by_digest.agg(
            F.min(struct("file", "offset", "length")).alias("payload_at")
        ),
        "payloads",
    )
    payload_at = when(col("is_revisit"), col("payload_at")).alias("payload_at")
    entries = size_aware_join(captures, payload_locations, ["shared"]).select(
        "url", "file", "offset", "length", payload_at
    )
    CaptureIndex.build(entries, f"{base_path}/{INDEX_FOLDER}", settings.block_lines)


def _fetch_records(
    captures: Iterable[dict], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=8)
    def read_payload(file: str, offset: int, length: int) -> bytes:
        return parse_record(folder.read(file, offset, length))[1]

    def decode_record(member: bytes, payload_at: dict | None) -> tuple:
        fields, payload = parse_record(member)
        payload = read_payload(**payload_at) if payload_at else payload
        digest = _base32(hashlib.sha1(payload).digest())
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(
                f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            int(fields[name]) if name in fields else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        return (
            page_id,
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            refers_to,
            digest,
            payload,
        )

    records, buffered_bytes = [], 0
    for (file, _), group in groupby(captures, itemgetter("file", "extent")):
        group = list(group)
        start = group[0]["offset"]
        data = folder.read(
            file, start, group[-1]["offset"] + group[-1]["length"] - start
        )
        for capture in group:
            pos = capture["offset"] - start
            records.append(
                decode_record(
                    data[pos : pos + capture["length"]], capture["payload_at"]
                )
            )
            buffered_bytes += capture["length"] + len(records[-1][-1])
            if buffered_bytes >= 8 * EXTENT_BYTES:
                yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)


def read_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Look up each ``url`` in the capture index of ``folder`` and read each matching record once.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (Base32) and the full
    ``payload``, including for revisit records. The job fails if a payload does not match its record's digest.
    """
    base_path = files.qualify_path(urls.sparkSession, folder)
    captures = CaptureIndex.open(
        urls.sparkSession, f"{base_path}/{INDEX_FOLDER}"
    ).lookup(urls)
    return (
        captures.withColumn("extent", expr(f"offset div {EXTENT_BYTES}"))
        .drop("url")
        # Each small index row expands to a full page, so Spark must not coalesce partitions by size.
        .repartition(get_shuffle_partitions(urls.sparkSession), "file", "extent")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            lambda batches: _fetch_records(_rows(batches), TaskFolder(base_path)),
            from_arrow_schema(RECORD_SCHEMA),
        )
    )
