"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from funnelcast.llm import queries
from funnelcast.llm.capture_index import (
    BOUND_CHARS,
    CaptureIndex,
    search_shard,
    to_surt_key,
)
from funnelcast.llm.task_files import AtomicFileWriter, TaskFolder
from funnelcast.llm.warc import ArchiveSettings, read_captures, write_archives
from funnelcast.operators.frames import create_small_dataframe
from tests.llm.samples import random_text, read_sample_rows, with_colliding_columns
from tests.support import assert_same_rows, get_data_dir

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (
            i,
            f"https://site{i % 7}.example.org/{i}",
            f"<p>{random_text(20, i % 150)}</p>",
        )
        for i in range(200)
    ),
    *(
        (300 + i, "http://example.com/popular", "the same everywhere")
        for i in range(60)
    ),
    (400, None, None),
    (401, "", ""),
    (402, "http://example.com/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (403, "http://例え.example/\u2028😀", "é" * 2_000_000),
    (404, "no url at all", "twice"),
    (404, "no url at all", "twice"),
    (None, "http://example.com/unnamed", "twice"),
]
SMALL_ARCHIVE_SETTINGS = ArchiveSettings(archive_bytes=5_000, block_lines=4)


def expected_records(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("revisit", first_id)
            if first_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        records.append(
            (
                page_id,
                *type_and_ref,
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                payload,
            )
        )
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    write_archives(
        with_colliding_columns(create_small_dataframe(spark, PAGES, SCHEMA)),
        str(archive_dir),
        SMALL_ARCHIVE_SETTINGS,
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, archive):
    assert_same_rows(
        read_captures(create_small_dataframe(spark, PAGES, SCHEMA), str(archive)).drop(
            "url"
        ),
        expected_records(PAGES),
    )


def test_deduplication_respects_min_revisit_bytes_with_skewed_keys(
    spark, tmp_path, heavy_routes
):
    pages_df = create_small_dataframe(spark, PAGES, SCHEMA)
    write_archives(pages_df, str(tmp_path), ArchiveSettings(min_revisit_bytes=6))
    assert_same_rows(
        read_captures(pages_df, str(tmp_path)).drop("url"), expected_records(PAGES, 6)
    )


def test_output_files_are_valid_warc(archive):
    headers = []
    for path in archive.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    assert len(headers) == len(PAGES)
    assert all(
        fields["WARC-Refers-To"] in response_ids
        for fields in headers
        if fields["WARC-Type"] != "response"
    )


def test_lookup_reads_only_matching_blocks_and_records(spark, archive):
    class CountingFolder(TaskFolder):
        blocks_read = 0

        def read(self, name, *byte_range):
            self.blocks_read += name.endswith(".cdx.gz")
            return super().read(name, *byte_range)

    index = CaptureIndex.open(spark, f"{archive}/index")
    key = "org,example,site3)/10"
    (shard,) = [
        shard for shard in index.shards if shard.first_key <= key <= shard.last_key
    ]
    folder = CountingFolder(index.location)
    assert (
        sum(map(len, search_shard(folder, shard, [key]))) == 1
        and folder.blocks_read <= 2
    )
    urls = [
        ("HTTP://WWW.Site3.example.org:80/10#top",),
        ("http://absent.example/",),
        ("http://zzz/",),
    ]
    assert_same_rows(
        read_captures(
            create_small_dataframe(spark, urls, "url string"), str(archive)
        ).select("page_id"),
        [(10,)],
    )


def test_lookup_finds_long_urls_with_common_prefix_using_truncated_shard_bounds(
    spark, tmp_path
):
    urls = [(f"http://example.com/{'😀' * 500}/{i}",) for i in range(100)] + [
        ("http://example.org/",)
    ]
    index = CaptureIndex.build(
        create_small_dataframe(spark, urls, "url string"), str(tmp_path), block_lines=4
    )
    assert (
        len(index.shards) > 1
        and max(len(key) for shard in index.shards for key in shard[:2]) == BOUND_CHARS
    )
    assert_same_rows(
        index.lookup(create_small_dataframe(spark, urls[::10], "url string")),
        urls[::10],
    )


def test_surt_keys_start_with_reversed_host(spark):
    expected_keys = {
        "https://me@Blog.Example.com:8080/A?b#c": "com,example,blog:8080)/A?b",
        "example.com": "com,example)/",
    }
    urls_df = create_small_dataframe(
        spark, [(url,) for url in expected_keys], "url string"
    )
    assert (
        dict(urls_df.select("url", to_surt_key(col("url"))).collect()) == expected_keys
    )


def test_retried_or_interrupted_write_publishes_no_extra_files(tmp_path):
    folder = TaskFolder(f"file:{tmp_path}")
    writers = [AtomicFileWriter(folder) for _ in range(3)]
    for writer in writers:
        writer.append(b"content")
    published_names = {writer.publish(".warc.gz") for writer in writers[:2]}
    assert [path.name for path in tmp_path.glob("*.warc.gz")] == list(published_names)


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    pages_df = create_small_dataframe(spark, PAGES[:1], SCHEMA)
    write_archives(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the archive.
    path.write_bytes(path.read_bytes()[:100] + b"????" + path.read_bytes()[104:])
    with pytest.raises(PythonException):
        read_captures(pages_df, str(tmp_path)).collect()


def test_sample_table_round_trips(spark):
    records = expected_records(
        [(row["page_id"], row["url"], row["html"]) for row in read_sample_rows("pages")]
    )
    expected = [
        (page_id, len(payload), digest, record_type, refers_to)
        for page_id, record_type, refers_to, digest, payload in records
    ]
    assert_same_rows(queries.warc_round_trip(spark, get_data_dir("sf0.01")), expected)


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(create_small_dataframe(spark, [], SCHEMA), str(tmp_path))
    assert (
        read_captures(
            create_small_dataframe(spark, PAGES[:3], SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
