"""Queries on the order and timing of each user's actions."""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions import calendar
from funnelcast.operators.funnel import filter_recent_steps, steps_before_orders
from funnelcast.operators.snapshots import build_monthly_snapshots
from funnelcast.operators.timeline import filter_by_types, build_timeline
from funnelcast.operators.type_features import (
    compute_duration_statistics,
    get_latest_per_type,
)
from funnelcast.queries.shared_sql import (
    ACTIONS_CTE,
    DAY_EXPR,
    HORIZONS_EXPR,
    MONTH_EXPR,
    TIMELINE_CTE,
)
from funnelcast.runtime import new_work_dir
from funnelcast.schema import DEFAULT_EVENT_SETTINGS
from funnelcast.sources.dead_letters import set_aside
from funnelcast.sources.sinks import overwrite_partitions
from funnelcast.sources.tables import read_table

APP_TIME_ZONE = "Asia/Shanghai"


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every action with its per-user sequence number, gap, dwell time and recency."""
    return build_timeline(read_table(spark, data_dir, "user_action"))


EVENT_TIMELINE_SQL = f"WITH {ACTIONS_CTE}, {TIMELINE_CTE} SELECT * FROM timeline"


def filter_recency_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel steps 5 to 7 from each user's last hour of activity."""
    return filter_recent_steps(read_table(spark, data_dir, "user_action"), horizon=3600)


FILTER_RECENCY_HORIZON_SQL = f"""WITH {ACTIONS_CTE}, {TIMELINE_CTE}
SELECT userid, actiontype, actiontime, actiontime + recency AS last_time, recency
FROM timeline WHERE actiontype IN (5, 6, 7) AND recency < 3600"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every action with its local time in the app's time zone, as a string and as date and time parts."""
    parts = {"text": calendar.local_text("actiontime", APP_TIME_ZONE)}
    parts |= calendar.calendar_parts("actiontime", APP_TIME_ZONE)
    return read_table(spark, data_dir, "user_action").withColumns(
        {f"local_{name}": parts[name] for name in parts}
    )


CALENDAR_PARTS_SQL = """
SELECT userid, actiontype, actiontime, strftime(t, '%Y-%m-%d %H:%M:%S') AS local_text,
       year(t)::INT AS local_year, month(t)::INT AS local_month, day(t)::INT AS local_day,
       (isodow(t) - 1)::INT AS local_weekday, hour(t)::INT AS local_hour, minute(t)::INT AS local_minute,
       second(t)::INT AS local_second
FROM (SELECT *, timezone('Asia/Shanghai', to_timestamp(actiontime)) AS t FROM user_action)"""


def latest_event_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest action for each of types 1 to 6, with its gap and dwell time."""
    return filter_by_types(
        get_latest_per_type(read_table(spark, data_dir, "user_action")),
        DEFAULT_EVENT_SETTINGS.latest_types,
    )


LATEST_EVENT_PER_TYPE_SQL = f"""WITH {ACTIONS_CTE}, {TIMELINE_CTE}
SELECT userid, actiontype, actiontime, gap, dwell FROM timeline WHERE actiontype BETWEEN 1 AND 6
QUALIFY seq = max(seq) OVER (PARTITION BY userid, actiontype)"""

_DURATION_STATISTICS_TEMPLATE = f"""WITH {ACTIONS_CTE}, {TIMELINE_CTE}
SELECT userid, actiontype, count({{0}}) AS measured, coalesce(avg({{0}}), 0) AS {{0}}_mean,
       coalesce(stddev_samp({{0}}), 0) AS {{0}}_std, coalesce(max({{0}}), 0) AS {{0}}_max,
       coalesce(min({{0}}), 0) AS {{0}}_min, coalesce(median({{0}}), 0) AS {{0}}_median
FROM timeline WHERE actiontype IN (5, 6, 7) GROUP BY userid, actiontype"""


def dwell_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user dwell time statistics for funnel steps 5, 6 and 7."""
    return compute_duration_statistics(
        read_table(spark, data_dir, "user_action"),
        "dwell",
        DEFAULT_EVENT_SETTINGS.timed_steps,
    )


DWELL_STATS_BY_TYPE_SQL = _DURATION_STATISTICS_TEMPLATE.format("dwell")


def gap_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user statistics on the time since the previous action for funnel steps 5, 6 and 7."""
    return compute_duration_statistics(
        read_table(spark, data_dir, "user_action"),
        "gap",
        DEFAULT_EVENT_SETTINGS.timed_steps,
    )


GAP_STATS_BY_TYPE_SQL = _DURATION_STATISTICS_TEMPLATE.format("gap")


def order_horizon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the funnel steps preceding each historical order within six lookback horizons."""
    return steps_before_orders(
        read_table(spark, data_dir, "order_history"),
        read_table(spark, data_dir, "user_action"),
    )


ORDER_HORIZON_COUNTS_SQL = f"""
SELECT orderid, horizon, o.userid, count(*) FILTER (actiontype = 5) AS type5_count,
       count(*) FILTER (actiontype = 6) AS type6_count, count(*) FILTER (actiontype = 7) AS type7_count
FROM (SELECT *, {HORIZONS_EXPR} AS horizon FROM order_history) o
LEFT JOIN user_action a ON a.userid = o.userid AND actiontime <= ordertime AND actiontime > ordertime - horizon
GROUP BY ALL"""


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of the activity, recency and horizon features, one partition per month."""
    count_columns = (
        f"action_type{step}_within_3600" for step in DEFAULT_EVENT_SETTINGS.timed_steps
    )
    actions = set_aside(
        read_table(spark, data_dir, "user_action"), new_work_dir(spark, "dead_letters")
    )
    snapshots = build_monthly_snapshots(actions).select(
        "as_of",
        "userid",
        "time_count",
        "first_time",
        "last_time",
        "type_share_6",
        "action_last_5",
        *count_columns,
    )
    return overwrite_partitions(snapshots, new_work_dir(spark, "snapshots"), "as_of")


MONTHLY_FEATURE_BACKFILL_SQL = f"""WITH {ACTIONS_CTE},
snapshots AS (SELECT DISTINCT ({MONTH_EXPR} + INTERVAL 1 MONTH)::DATE AS as_of FROM actions),
seen AS (
    SELECT *, max(actiontime) OVER (PARTITION BY as_of, userid) - actiontime AS recency
    FROM snapshots JOIN actions ON {DAY_EXPR} < as_of)
SELECT as_of, userid, count(*) AS time_count, min(actiontime) AS first_time, max(actiontime) AS last_time,
       count(*) FILTER (actiontype = 6) / count(*) AS type_share_6,
       coalesce(min(recency) FILTER (actiontype = 5), 100000) AS action_last_5,
       count(*) FILTER (actiontype = 5 AND recency < 3600) AS action_type5_within_3600,
       count(*) FILTER (actiontype = 6 AND recency < 3600) AS action_type6_within_3600,
       count(*) FILTER (actiontype = 7 AND recency < 3600) AS action_type7_within_3600
FROM seen GROUP BY as_of, userid"""
