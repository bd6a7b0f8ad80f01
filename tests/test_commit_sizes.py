"""Tests that a commit with an accurate size estimate is bucketed in a single write."""

import pytest
from funnelcast.sources.commits import BUCKET_BYTES_SETTING, KeyedTable
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize(
    ("expected_bytes", "kinds"), [(500_000, ["full"]), (100_000, ["full", "compacted"])]
)
def test_commit_is_rewritten_only_when_size_is_greatly_underestimated(
    spark, tmp_path, expected_bytes, kinds
):
    df = spark.range(40_000).selectExpr("id", "xxhash64(id) AS x")
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    with settings(spark, {BUCKET_BYTES_SETTING: "40000"}):
        for _ in range(2):
            keyed_table.replace(df, "initial", expected_bytes)
        assert [
            commit.kind for commit in keyed_table.commits()
        ] == kinds and keyed_table.commits()[-1].buckets == 16
        assert_same_rows(keyed_table.lookup(spark.range(3)), df.filter("id < 3"))
    assert keyed_table.read().count() == 40_000
