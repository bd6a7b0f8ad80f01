"""Tests for the wide event feature table, its sparse vectors, calendar columns and monthly snapshots."""

import math
from datetime import date

import pytest

from funnelcast.operators import skew
from funnelcast.operators.calendar_features import (
    Calendar,
    calendar_and_heavy_users,
    daily_open_spans,
    monthly_opens,
)
from funnelcast.operators.columns import assemble_sparse_features, get_feature_names
from funnelcast.operators.frames import create_small_dataframe
from funnelcast.operators.snapshots import build_monthly_snapshots
from funnelcast.plans.event_table import (
    event_features,
    build_event_vectors,
    update_event_features,
)
from funnelcast.queries import event_features as queries
from funnelcast.queries.event_features import event_feature_table, feature_table_write
from funnelcast.queries.timing import filter_recency_horizon, monthly_feature_backfill
from funnelcast.schema import EventSettings
from funnelcast.sources.sinks import overwrite_partitions
from funnelcast.sources.tables import read_table, read_users
from tests import brute_force
from tests.odd_tables import (
    SECONDS_PER_DAY,
    PROFILE_USERS,
    START_TIMESTAMP,
    write_tables,
)
from tests.support import assert_same_rows, get_physical_plan, settings, table

# (action type, seconds since the start of 2024) pairs by user ID. User 3 has a profile but no actions.
HISTORIES = {
    1: [(1, 0), (2, 10), (3, 70), (5, 100), (6, 130), (1, 400), (5, 500), (7, 700)],
    2: [(5, 1000)],
    4: [
        (1, 0),
        (2, 100),
        (4, 400),
        (1, 2678400),
        (2, 2678410),
        (8, 2678500),
        (9, 2678500),
    ],
}
EXPECTED_FEATURES = {
    "count_action_type1_day_2024_1": (2, 0, 0, 1),
    "count_action_type1_day_2024_2": (0, 0, 0, 1),
    "time_gap_action_type1_actionTime_2024_1_1": (400, 0, 0, 0),
    "action_read_mean": (60, 0, 0, 150),
    "action_read_std": (0, 0, 0, 212.132034),
    "action_type5_within_600": (1, 1, 0, 0),
    "action_type5_within_1800": (2, 1, 0, 0),
    "action_type5_long_mean": (115, 0, 0, 0),
    "action_type5_long_std": (120.208153, 0, 0, 0),
    "action_type5_gap_median": (65, 0, 0, 0),
    "action_type7_long_mean": (0, 0, 0, 0),
    "funnel_6_5_last_diff": (-370, -1704068200, 0, 0),
    "funnel_6_5_first_diff": (30, -1704068200, 0, 0),
    "funnel_6_5_rt": (-12.333333, 1, 0, 0),
    "type_share_5": (0.25, 1, 0, 0),
    "action_last_1": (300, 100000, 0, 100),
    "action_last_5": (200, 0, 0, 100000),
    "action_last_5_6": (-370, -100000, 0, 0),
    "action_long_5": (200, 100000, 0, 100000),
    "action_long_6_rt": (1, math.inf, 0, math.inf),
    "time_count": (8, 1, 0, 7),
}


@pytest.fixture
def users(spark):
    return create_small_dataframe(spark, [(1,), (2,), (3,), (4,)], "userid bigint")


@pytest.fixture
def actions(spark):
    rows = [
        (user_id, action_type, START_TIMESTAMP + offset)
        for user_id, events in HISTORIES.items()
        for action_type, offset in events
    ]
    return table(spark, "user_action", rows)


def assert_matches_brute_force(result_df, action_rows, time_zone="UTC"):
    rows_by_user = {row.userid: row.asDict() for row in result_df.collect()}
    assert sorted(rows_by_user) == sorted(PROFILE_USERS)
    for user_id, row in rows_by_user.items():
        expected = brute_force.event_features(
            brute_force.history(action_rows, user_id), time_zone
        )
        assert row == pytest.approx(
            dict.fromkeys(row, 0) | expected | {"userid": user_id}, rel=1e-12, abs=1e-9
        )


def test_features_match_hand_computed_values(users, actions):
    result_df = event_features(users, actions)
    rows = sorted(result_df.collect())
    assert len(result_df.columns) == 1 + 104 + 2 + 2
    for name, expected in EXPECTED_FEATURES.items():
        assert [row[name] for row in rows] == pytest.approx(expected, abs=1e-6), name


@pytest.mark.parametrize("query", [event_feature_table, feature_table_write])
def test_every_column_matches_brute_force(spark, odd, odd_folder, query):
    assert_matches_brute_force(query(spark, odd_folder), odd["user_action"])


def test_skewed_users_match_brute_force_in_dst_time_zone(
    spark, odd, odd_folder, heavy_routes
):
    actions_df = read_table(spark, odd_folder, "user_action").repartition(5)
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        result_df = event_features(
            read_users(spark, odd_folder),
            actions_df,
            settings=EventSettings(zone="Europe/London"),
        )
        assert_matches_brute_force(result_df, odd["user_action"], "Europe/London")


def test_event_vectors_match_vectors_assembled_from_wide_table(users, actions):
    direct_df = build_event_vectors(users, actions)
    assembled_df = assemble_sparse_features(event_features(users, actions))
    assert get_feature_names(direct_df) == get_feature_names(assembled_df)
    assert_same_rows(direct_df, assembled_df)


def test_incremental_update_matches_full_rebuild_using_only_affected_users_actions(
    spark, users, actions
):
    april_timestamp = START_TIMESTAMP + 100 * SECONDS_PER_DAY
    late_rows = [
        (1, 5, START_TIMESTAMP + 50),
        (3, 1, april_timestamp),
        (3, 1, april_timestamp + 9),
        (2, None, april_timestamp),
        (99, 1, START_TIMESTAMP - SECONDS_PER_DAY),
    ]
    late_df = table(spark, "user_action", late_rows)
    previous_df = event_features(users, actions).localCheckpoint()
    rebuilt_df = event_features(users, actions.union(late_df))
    updated_df = update_event_features(
        previous_df, users, actions.filter("userid = 1").union(late_df), late_df
    )
    assert (
        updated_df.dtypes == rebuilt_df.dtypes
        and len(updated_df.columns) == len(previous_df.columns) + 4
    )
    assert_same_rows(updated_df, rebuilt_df)


def test_action_log_is_scanned_shuffled_and_windowed_once(
    spark, odd_folder, large_inputs
):
    plan_lines = get_physical_plan(event_feature_table(spark, odd_folder)).splitlines()
    assert sum("FileScan" in line and "actiontime" in line for line in plan_lines) == 1
    assert sum(" Window " in line for line in plan_lines) == 1
    # The second exchange shuffles the user IDs.
    assert (
        sum("Exchange" in line and "ReusedExchange" not in line for line in plan_lines)
        == 2
    )


@pytest.mark.parametrize("query", [filter_recency_horizon, queries.horizon_type_counts])
def test_horizon_queries_avoid_window_functions(spark, odd_folder, large_inputs, query):
    assert "Window" not in get_physical_plan(query(spark, odd_folder))


def test_explicit_months_and_days_determine_pivot_columns(users, actions):
    monthly_df = monthly_opens(users, actions, [date(2024, 10, 1), date(2024, 2, 1)])
    assert monthly_df.columns == [
        "userid",
        "count_action_type1_day_2024_2",
        "count_action_type1_day_2024_10",
    ]
    assert_same_rows(monthly_df, [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 1, 0)])

    daily_df = daily_open_spans(
        users, actions, [date(2024, 3, 9), date(2024, 1, 1), date(2023, 12, 31)]
    )
    assert [name.split("Time_")[1] for name in daily_df.columns[1:]] == [
        "2023_12_31",
        "2024_1_1",
        "2024_3_9",
    ]
    assert_same_rows(
        daily_df, [(1, 0, 400, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0)]
    )


def test_calendar_is_parsed_from_column_names(users, actions):
    assert Calendar.of_columns(
        event_features(users, actions).columns
    ) == Calendar.of_log(actions)


def test_single_scan_finds_calendar_and_skewed_users(spark, users, monkeypatch):
    actions_df = spark.range(400_000).selectExpr(
        "IF(id % 2 = 0, 1, id) AS userid",
        "IF(id % 10001 = 0, 1, 2) AS actiontype",
        "id * 10 AS actiontime",
    )
    calendar, skewed_users = calendar_and_heavy_users(actions_df)
    assert (calendar, skewed_users) == (
        Calendar.of_log(actions_df),
        skew.heavy_keys(actions_df, ["userid"]),
    )
    assert (len(calendar.days), len(skewed_users)) == (40, 1)

    monkeypatch.setattr(
        skew, "heavy_keys", lambda *_: pytest.fail("the log was probed again")
    )
    assert Calendar.of_columns(event_features(users, actions_df).columns) == calendar


def test_monthly_pivot_works_when_daily_column_limit_is_exceeded(spark, users):
    actions_df = spark.range(10_001).selectExpr(
        "1L AS userid", "1 AS actiontype", f"id * {SECONDS_PER_DAY} AS actiontime"
    )
    for infer_calendar in (Calendar.of_log, calendar_and_heavy_users):
        with pytest.raises(ValueError, match="pin a calendar"):
            infer_calendar(actions_df)
    _, *open_counts = monthly_opens(users, actions_df).filter("userid = 1").first()
    assert (len(open_counts), sum(open_counts), open_counts[:3]) == (
        329,
        10_001,
        [31, 28, 31],
    )


def test_millisecond_timestamp_gets_separate_month_day_and_snapshot(spark, tmp_path):
    action_rows = [
        (1, 1, START_TIMESTAMP),
        (1, 1, 1_700_000_000_000),
        (1, 1, 1_700_000_000_007),
    ]
    data_dir = write_tables(
        tmp_path, {"user_profile": [(1, None, None, None)], "user_action": action_rows}
    )
    expected_monthly = [
        (1, "count_action_type1_day_2024_1", 1),
        (1, "count_action_type1_day_55840_11", 2),
    ]
    day_column = "time_gap_action_type1_actionTime_55840_11_8"
    assert_same_rows(queries.monthly_count_pivot(spark, data_dir), expected_monthly)
    assert_same_rows(queries.daily_span_pivot(spark, data_dir), [(1, day_column, 7)])
    assert_same_rows(
        event_feature_table(spark, data_dir).select(day_column, "time_count"), [(7, 3)]
    )
    snapshots_df = monthly_feature_backfill(spark, data_dir).selectExpr(
        "string(as_of)", "time_count"
    )
    assert_same_rows(snapshots_df, [("2024-02-01", 1), ("+55840-12-01", 3)])


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_out_of_range_timestamps_are_counted_and_their_columns_parsed(
    spark, users, zone
):
    event_settings = EventSettings(zone=zone)
    timestamps = (
        -(10**12),
        -62 * 10**9,
        START_TIMESTAMP * 10**6,
        START_TIMESTAMP * 10**9,
    )
    actions_df = table(
        spark, "user_action", [(1, 1, timestamp) for timestamp in timestamps]
    )
    result_df = event_features(users, actions_df, settings=event_settings)
    assert result_df.filter("userid = 1").first()[1:5] == (1, 1, 1, 1)
    assert Calendar.of_columns(result_df.columns) == Calendar.of_log(
        actions_df, event_settings
    )


def test_snapshot_rerun_overwrites_only_its_partition(spark, actions, tmp_path):
    path = str(tmp_path / "snapshots")
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    overwrite_partitions(build_monthly_snapshots(actions), path, "as_of")
    corrected_df = actions.union(
        table(
            spark,
            "user_action",
            [
                (2, 6, START_TIMESTAMP + SECONDS_PER_DAY),
                (2, 6, START_TIMESTAMP + 90 * SECONDS_PER_DAY),
            ],
        )
    )
    stored_df = overwrite_partitions(
        build_monthly_snapshots(corrected_df, [march]), path, "as_of"
    )
    assert_same_rows(
        stored_df.filter("userid = 2").select("as_of", "time_count"),
        [(february, 1), (march, 2)],
    )


@pytest.mark.parametrize(
    "options", [{"dates": [date(2024, 2, 2)]}, {"horizon": 40 * SECONDS_PER_DAY}]
)
def test_snapshots_reject_options_incompatible_with_monthly_aggregates(
    actions, options
):
    with pytest.raises(ValueError):
        build_monthly_snapshots(actions, **options)


def test_stored_wide_table_is_vectorized_without_interpreted_expressions(
    spark, tmp_path
):
    values = [0.0, -0.0, None, math.nan, math.inf, -2.5] * 25
    schema = ", ".join(["userid bigint", *(f"cell{i} double" for i in range(150))])
    create_small_dataframe(
        spark, [(1, *values), (2, *[0.0] * 150)], schema
    ).write.parquet(str(tmp_path / "wide"))
    vectors_df = assemble_sparse_features(spark.read.parquet(str(tmp_path / "wide")))
    expected = [
        (1, ([i for i in range(150) if i % 6 > 3], [1e30, -2.5] * 25)),
        (2, ([], [])),
    ]
    assert sorted(vectors_df.collect()) == expected
    plan = get_physical_plan(vectors_df)
    assert "lambdafunction" not in plan
    assert not any(
        "inline(" in line and "cell149" in line for line in plan.splitlines()
    )
