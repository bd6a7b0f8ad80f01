"""Tests that skewed keys are detected, give the same results as regular keys, and are spread across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from funnelcast.operators import funnel, skew
from funnelcast.operators.frames import create_small_dataframe
from funnelcast.operators.ranking import add_row_index, roc_auc
from funnelcast.operators.timeline import build_timeline
from tests.support import assert_same_rows, get_physical_plan, settings

NUM_ROWS = 900_000


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "hot_time", ["id * 7", "1000L"], ids=["many seconds", "copies of one action"]
)
def test_skewed_user_is_spread_across_partitions(spark, large_inputs, hot_time):
    actions_df = spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, -1, id div 50) AS userid",
        "5 AS actiontype",
        f"IF(id % 3 = 0, {hot_time}, id) AS actiontime",
    )
    timeline_df = build_timeline(actions_df)
    assert max_partition_fraction(timeline_df) < 0.15
    row_count, distinct_seq_count, max_seq, total_gap, total_dwell, max_recency = (
        timeline_df.filter("userid = -1")
        .selectExpr(
            "count(*)",
            "count(DISTINCT seq)",
            "max(seq)",
            "sum(gap)",
            "sum(dwell)",
            "max(recency)",
        )
        .first()
    )
    assert row_count == distinct_seq_count == max_seq == NUM_ROWS // 3
    assert total_gap == total_dwell == max_recency


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, large_inputs, hot_key):
    df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = skew.lookup_join(
        df, spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert max_partition_fraction(joined_df) < 0.15
    assert joined_df.filter("value <=> -key").count() == NUM_ROWS


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_with_mismatched_key_types(
    spark, heavy_routes, how
):
    keys = [1] * 50 + [2] * 40 + [None] * 35 + [3, 4, 4]
    df = create_small_dataframe(
        spark, list(zip(keys, range(len(keys)))), "key int, position int"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(1, "a"), (4, "b"), (None, "c"), (2**32 + 2, "d")],
        "key bigint, value string",
    )
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_is_salted_when_skewed_key_limit_is_exceeded(
    spark, heavy_routes, large_inputs, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    df = spark.range(9000).selectExpr("nullif(id % 3, 2) AS key")
    lookup_df = create_small_dataframe(
        spark, [(1, "a"), (None, "b")], "key int, value string"
    )
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    assert max_partition_fraction(
        joined_df
    ) < 0.2 and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_all_keys_are_split_when_skewed_key_limit_is_exceeded(
    spark, heavy_routes, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    df = create_small_dataframe(spark, [(1,)] * 50 + [(2,)] * 40 + [(3,)], "key int")
    assert_same_rows(
        skew.apply_with_skew_split(
            df, ["key"], plain=pytest.fail, split=lambda skewed_df: skewed_df
        ),
        df,
    )


def test_no_broadcast_without_skewed_keys(spark, large_inputs):
    df = spark.range(1000)
    assert "Broadcast" not in get_physical_plan(
        skew.lookup_join(df, df.withColumn("one", lit(1)), ["id"])
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_filter_keys_are_broadcast_only_below_size_threshold(
    spark, large_inputs, limit, broadcast
):
    with settings(spark, {skew.BROADCAST_BYTES_SETTING: str(limit)}):
        filtered_df = skew.filter_by_keys(
            spark.range(100).selectExpr("id div 2 AS id"), spark.range(45, 60)
        )
    assert ("Broadcast" in get_physical_plan(filtered_df)) == broadcast
    assert_same_rows(filtered_df, [(key,) for key in range(45, 50)] * 2)


def test_running_totals_accumulate_across_time_buckets(spark, heavy_routes):
    timestamps = [i * 700 - 9000 for i in range(60)]
    amounts = [None if i % 7 < 3 else i % 11 for i in range(60)]
    df = create_small_dataframe(
        spark,
        [(1, *row) for row in zip(timestamps, amounts)],
        "key int, time bigint, amount bigint",
    )
    aggregations = {"total": F.sum("amount"), "peak": F.max("amount")}
    running_aggregations = {"total": skew.RUNNING_SUM, "peak": skew.RUNNING_MAX}
    result_df = skew.running_by_second(
        df, "key", "time", aggregations, running_aggregations
    )
    non_null_prefixes = accumulate(
        [] if amount is None else [amount] for amount in amounts
    )
    expected = [
        (timestamp, sum(prefix) if prefix else None, max(prefix, default=None))
        for timestamp, prefix in zip(timestamps, non_null_prefixes)
    ]
    assert_same_rows(result_df.select("time", "total_so_far", "peak_so_far"), expected)


@pytest.mark.parametrize(
    "key", ["id div 10", "0L"], ids=["ordinary keys", "a heavy key"]
)
def test_running_total_partitions_scale_with_row_count(spark, key):
    df = spark.range(20_000).selectExpr(f"{key} AS key", "id * 360 AS time")
    with settings(
        spark, {"spark.funnelcast.taskRows": "1000", skew.HEAVY_ROWS_SETTING: "100"}
    ):
        totals_df = skew.running_by_second(
            df, "key", "time", {"rows": "count(*)"}, {"rows": skew.RUNNING_SUM}
        )
        assert max_partition_fraction(totals_df.filter("rows_so_far > 0")) < 0.08


def test_steps_before_orders_sizes_partitions_by_action_and_order_counts(
    spark, monkeypatch
):
    def spy_running_by_second(*args, **kwargs):
        captured_dfs.append(skew.running_by_second(*args, **kwargs))
        return captured_dfs[-1]

    captured_dfs = []
    monkeypatch.setattr(funnel, "running_by_second", spy_running_by_second)
    orders_df = spark.range(2500).selectExpr(
        "id AS orderid", "id AS userid", "1000L AS ordertime"
    )
    actions_df = spark.range(2500).selectExpr(
        "id AS userid", "5 AS actiontype", "0L AS actiontime"
    )
    with settings(spark, {"spark.funnelcast.taskRows": "1000"}):
        counts_df = funnel.steps_before_orders(orders_df, actions_df)
    assert counts_df.filter("type5_count = int(horizon > 1000)").count() == 6 * 2500
    assert max_partition_fraction(captured_dfs[0]) < 0.08


@pytest.mark.parametrize(
    "buyer", ["id", "id div 4000"], ids=["ordinary users", "a heavy user"]
)
def test_order_join_partitions_scale_with_order_count(spark, buyer):
    orders_df = spark.range(4000).selectExpr(
        "id AS orderid", f"{buyer} AS userid", "id * 1000 AS ordertime"
    )
    actions_df = orders_df.selectExpr(
        "userid", "5 AS actiontype", "ordertime AS actiontime"
    )
    sizing_conf = {skew.TASK_ROWS_SETTING: "1000", skew.HEAVY_ROWS_SETTING: "100"}
    with settings(spark, sizing_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts_df = funnel.steps_before_orders(orders_df, actions_df).filter(
            "horizon = 600 AND type5_count = 1"
        )
        assert counts_df.count() == 4000
        assert max_partition_fraction(counts_df) < 0.08


def test_row_index_is_contiguous_across_partitions(spark, large_inputs):
    indexed_df = add_row_index(
        spark.range(5000).selectExpr("xxhash64(id) AS value"), ["value"], "position"
    )
    assert max_partition_fraction(indexed_df) < 0.25
    assert [row.position for row in sorted(indexed_df.collect())] == list(range(5000))


def test_distributed_auc_matches_pairwise_computation(spark, large_inputs):
    rng = random.Random(1)
    rows = [
        (fold, rng.randrange(2), rng.choice([0.5, round(rng.random(), 2)]))
        for fold in (0, 1) * 400
    ]
    rows += [(2, 1, 0.3), (3, 0, 0.1), (3, 0, 0.4), (3, 1, 0.4), (3, 1, 0.8)]
    expected = []
    for fold in range(4):
        pos_scores, neg_scores = (
            [
                score
                for row_fold, label, score in rows
                if (row_fold, label) == (fold, target_label)
            ]
            for target_label in (1, 0)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
        )
        expected.append(
            (
                fold,
                len(pos_scores),
                len(neg_scores),
                u_statistic / len(pos_scores) / len(neg_scores) if neg_scores else None,
            )
        )
    assert expected[3][3] == 0.875
    assert_same_rows(
        roc_auc(
            create_small_dataframe(spark, rows, "fold int, label int, score double"),
            ["fold"],
        ),
        expected,
    )
