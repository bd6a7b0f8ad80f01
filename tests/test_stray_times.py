"""Tests that corrupt or wrong-unit timestamps never fail a job and are never silently dropped."""

import random
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from funnelcast.functions import calendar
from funnelcast.operators.frames import named, create_small_dataframe
from funnelcast.queries import event_features, maintenance, quality, timing
from funnelcast.schema import TABLE_SCHEMAS
from funnelcast.streaming.actions import browse_spans, monthly_open_counts
from funnelcast.streaming.jobs import read_file_stream
from tests.odd_tables import START_TIMESTAMP, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    delete_last_checkpoint_commit,
    table,
)

# Synthetic out-of-range timestamps (microseconds, nanoseconds, int64 limits) mapped to the intended epoch seconds.
OUT_OF_RANGE_TIMES = {
    START_TIMESTAMP * 10**6: START_TIMESTAMP,
    START_TIMESTAMP * 10**9: START_TIMESTAMP,
    2**63 - 1: None,
    -(2**63): None,
}
VALID_ACTIONS = [
    (1, 1, START_TIMESTAMP),
    (1, 2, START_TIMESTAMP + 5),
    (1, 3, START_TIMESTAMP + 65),
    (2, 5, START_TIMESTAMP + 70),
]
OUT_OF_RANGE_ACTIONS = [
    (1, action_type, timestamp)
    for timestamp in OUT_OF_RANGE_TIMES
    for action_type in (1, 2, 5)
]
DEAD_LETTERS = [
    (*action, OUT_OF_RANGE_TIMES[action[2]]) for action in OUT_OF_RANGE_ACTIONS
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Return two data directories: one with only valid actions, and one that also has out-of-range actions."""
    action_logs = VALID_ACTIONS, VALID_ACTIONS + OUT_OF_RANGE_ACTIONS
    return [
        write_tables(tmp_path_factory.mktemp("log"), {"user_action": action_rows})
        for action_rows in action_logs
    ]


def get_datetime_parts_numpy(epoch_seconds: int, zone: str) -> tuple:
    """Compute the expected formatted timestamp and date parts using NumPy's 64-bit dates.

    The UTC offset is looked up in a calendar-equivalent year within the range of Python's ``datetime``.
    """
    cycles = max(0, epoch_seconds // calendar.SECONDS_PER_CYCLE - 3) + min(
        0, epoch_seconds // calendar.SECONDS_PER_CYCLE + 3
    )
    shifted_datetime = datetime.fromtimestamp(
        epoch_seconds - cycles * calendar.SECONDS_PER_CYCLE, ZoneInfo(zone)
    )
    epoch_days, second_of_day = divmod(
        epoch_seconds + shifted_datetime.utcoffset() // timedelta(seconds=1), 86400
    )
    year, month, day = map(int, str(np.datetime64(epoch_days, "D")).rsplit("-", 2))
    time_parts = second_of_day // 3600, second_of_day // 60 % 60, second_of_day % 60
    formatted = f"{'-' * (year < 0)}{abs(year):04}-{month:02}-{day:02} " + ":".join(
        f"{part:02}" for part in time_parts
    )
    return (
        epoch_seconds,
        formatted,
        year if abs(year) < 2**31 else None,
        month,
        day,
        shifted_datetime.weekday(),
        *time_parts,
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_formatting_and_date_parts_cover_full_int64_range(spark, zone):
    rng = random.Random(0)
    timestamps = [
        *OUT_OF_RANGE_TIMES,
        0,
        -1,
        *(
            rng.randrange(-(2**bits), 2**bits)
            for bits in range(20, 64)
            for _ in range(40)
        ),
    ]
    df = create_small_dataframe(
        spark, [(timestamp,) for timestamp in (*timestamps, None)], "time long"
    )
    result_df = df.select(
        "time",
        calendar.local_text("time", zone),
        *named(calendar.calendar_parts("time", zone)),
    )
    assert_same_rows(
        result_df,
        [
            *(get_datetime_parts_numpy(timestamp, zone) for timestamp in timestamps),
            (None,) * 9,
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        event_features.daily_browse_span,
        timing.monthly_feature_backfill,
        maintenance.action_store_merge,
    ],
)
def test_date_queries_skip_only_out_of_range_rows(spark, folders, query):
    expected, actual = (query(spark, data_dir).collect() for data_dir in folders)
    assert sorted(actual) == sorted(expected) != []


def test_time_unit_report_distinguishes_units(spark, folders):
    report_df = quality.time_unit_report(spark, folders[1])
    assert_matches_sql(report_df, quality.TIME_UNIT_REPORT_SQL, folders[1])
    expected = {"seconds": 0, "microseconds": 3, "nanoseconds": 3, "unknown": 6}
    assert_same_rows(
        report_df.select("apparent_unit", "dead_letters"), expected.items()
    )


@pytest.mark.parametrize(
    ("make_job", "measure", "total"),
    [(monthly_open_counts, "opens", 2), (browse_spans, "actions", 4)],
)
def test_streams_keep_running_and_write_dead_letters_exactly_once(
    spark, tmp_path, caplog, make_job, measure, total
):
    input_dir = str(tmp_path / "inbox")
    for rows in (VALID_ACTIONS + OUT_OF_RANGE_ACTIONS, VALID_ACTIONS):
        table(spark, "user_action", rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        job = make_job(
            read_file_stream(spark, input_dir, TABLE_SCHEMAS["user_action"]),
            str(tmp_path),
        )
        result_df = job.catch_up()
        delete_last_checkpoint_commit(tmp_path / "dead_letters")
    assert_same_rows(result_df.select("userid", measure), [(1, total)])
    assert_same_rows(job.dead_letters.result(), DEAD_LETTERS)
    assert "dead letters so far: 12" in caplog.text
