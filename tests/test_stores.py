"""Tests that stored tables stay consistent after interrupted writes and duplicate deliveries."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, spark_partition_id

from funnelcast.operators.frames import create_small_dataframe
from funnelcast.plans.event_table import event_features
from funnelcast.runtime import get_shared_dir
from funnelcast.sources import commits, files
from funnelcast.sources.commits import AppendTable, KeyedTable
from funnelcast.sources.sinks import write_predictions
from funnelcast.sources.tables import read_table
from tests.support import assert_same_rows, settings, table

FEATURES = [(1, 0.1), (2, float("inf")), (3, None), (4, -float("inf"))]


def pairs(spark, rows):
    return create_small_dataframe(spark, rows, "userid bigint, value double")


def with_failing_tasks(df):
    """Return a DataFrame with the same schema whose tasks fail when its rows are computed."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "stopped").isNull()
    )


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def corrupt_file_body(part_file):
    """Simulate corruption between the file's header and footer, and delete the stale checksum file."""
    content = part_file.read_bytes()
    part_file.write_bytes(content[:4] + b"\xff" * 24 + content[28:])
    part_file.with_name(f".{part_file.name}.crc").unlink()


def test_listing_preserves_names_with_special_characters(spark, tmp_path):
    names = ["a, b", "c,d}", "e=f"]
    for name in names:
        (tmp_path / name).mkdir()
    assert files.children(spark, str(tmp_path)) == names
    assert (
        files.children(spark, str(tmp_path / "e=f"))
        == files.children(spark, str(tmp_path / "absent"))
        == []
    )


def test_predictions_are_overwritten_with_header_and_no_index(spark, tmp_path):
    path = str(tmp_path / "predictions")
    write_predictions(pairs(spark, FEATURES), path, "value")
    assert_same_rows(
        write_predictions(pairs(spark, [(7, 1 / 3)]), path, "value"), [(7, 1 / 3)]
    )
    assert [part_file.read_text() for part_file in get_part_file_mtimes(tmp_path)] == [
        f"userid,orderType\n7,{1 / 3}\n"
    ]


@pytest.mark.parametrize("bucket_bytes", ["300", "1000000"])
def test_upserts_keep_latest_row_after_compaction(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(commits, "MAX_LIVE_COMMITS", 3)
    keyed_table = KeyedTable(spark, str(tmp_path), ["userid"])
    expected = {}
    for step in range(7):
        updates = {0: float(step), step + 1: None, step // 2: float(step)}
        with settings(spark, {commits.BUCKET_BYTES_SETTING: bucket_bytes}):
            keyed_table.upsert(pairs(spark, list(updates.items())), f"step-{step}")
            keyed_table.upsert(pairs(spark, [(0, -1.0)]), "step-0")
        expected |= updates
        assert_same_rows(keyed_table.read(), expected.items())
    assert [commit.kind for commit in keyed_table.commits()].count("compacted") >= 2
    assert_same_rows(
        keyed_table.lookup(spark.range(2).toDF("userid")), [(0, 6.0), (1, 3.0)]
    )


def test_append_table_lookup_spans_commits_with_different_bucket_counts(
    spark, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path), bucket_key="userid")
    with settings(spark, {commits.BUCKET_BYTES_SETTING: "4000"}):
        for num_users in (10, 3_000, 20_000, 30_000):
            append_table.append(
                spark.range(num_users, numPartitions=1).selectExpr(
                    "id AS userid", f"{num_users} AS of"
                ),
                str(num_users),
            )
    assert (
        len({commit.buckets for commit in append_table.commits()}) >= 3
        and append_table.read().count() == 53_010
    )
    matched_df = append_table.lookup(
        create_small_dataframe(spark, [(7,)], "userid int"), without="30000"
    )
    assert_same_rows(matched_df, [(7, 10), (7, 3_000), (7, 20_000)])
    assert len(matched_df.inputFiles()) == 3


def test_files_from_incomplete_write_are_ignored(spark, tmp_path):
    AppendTable(spark, str(tmp_path)).append(pairs(spark, [(1, 1.0)]), "first")
    next(tmp_path.rglob("_SUCCESS")).unlink()
    reopened_table = AppendTable(spark, str(tmp_path))
    reopened_table.append(pairs(spark, [(2, 2.0)]), "first")
    assert_same_rows(reopened_table.read(), [(2, 2.0)])


def test_cluster_requires_shared_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
    assert (
        [
            get_shared_dir(
                mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
            )
        ]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
