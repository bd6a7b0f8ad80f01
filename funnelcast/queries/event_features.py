"""Queries for the individual event feature blocks and the full event feature table."""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.operators import type_features as blocks
from funnelcast.operators.calendar_features import (
    browse_statistics,
    daily_open_spans,
    daily_spans,
    monthly_opens,
)
from funnelcast.operators.frames import unpivot_features, join_to_spine
from funnelcast.plans.event_table import event_features
from funnelcast.queries.shared_sql import (
    ACTIONS_CTE,
    DAY_EXPR,
    MONTH_EXPR,
    RECENCY_EXPRS,
    SHARE_EXPRS,
    TIMELINE_CTE,
    join_profiles_sql,
)
from funnelcast.runtime import new_work_dir
from funnelcast.schema import DEFAULT_EVENT_SETTINGS
from funnelcast.sources.dead_letters import set_aside
from funnelcast.sources.feature_store import FeatureStore
from funnelcast.sources.sinks import write_parquet
from funnelcast.sources.tables import read_table, read_users


def event_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all event features per profile user, with a column for each month and day in the action log."""
    return event_features(
        read_users(spark, data_dir), read_table(spark, data_dir, "user_action")
    )


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all event features as CSV with a header, for tools that cannot read Parquet, and read them back."""
    return FeatureStore(spark, new_work_dir(spark, "features"), "csv").write(
        event_feature_table(spark, data_dir)
    )


def monthly_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each profile user's app open counts pivoted by month, and return them in long format."""
    pivoted_df = monthly_opens(
        read_users(spark, data_dir), read_table(spark, data_dir, "user_action")
    )
    return unpivot_features(
        write_parquet(pivoted_df, new_work_dir(spark, "monthly_opens")),
        ["userid"],
        "opens",
        "bigint",
    )


MONTHLY_COUNT_PIVOT_SQL = f"""WITH {ACTIONS_CTE},
counts AS (
    SELECT userid, strftime({MONTH_EXPR}, 'count_action_type1_day_%Y_%-m') AS feature, count(*) AS opens
    FROM actions WHERE actiontype = 1 GROUP BY ALL)
SELECT userid, feature, coalesce(opens, 0) AS opens
FROM (SELECT userid, unnest((SELECT list(DISTINCT feature) FROM counts)) AS feature FROM user_profile)
LEFT JOIN counts USING (userid, feature)"""


def daily_span_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time from first to last app open pivoted by day, and return the nonzero spans in long format."""
    pivoted_df = daily_open_spans(
        read_users(spark, data_dir), read_table(spark, data_dir, "user_action")
    )
    return unpivot_features(
        write_parquet(pivoted_df, new_work_dir(spark, "daily_spans")),
        ["userid"],
        "span",
        "bigint",
        skip_zeros=True,
    )


DAILY_SPAN_PIVOT_SQL = f"""WITH {ACTIONS_CTE}
SELECT userid, strftime({DAY_EXPR}, 'time_gap_action_type1_actionTime_%Y_%-m_%-d') AS feature,
       max(actiontime) - min(actiontime) AS span
FROM actions SEMI JOIN user_profile USING (userid) WHERE actiontype = 1 GROUP BY 1, 2 HAVING span > 0"""


def daily_browse_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from first to last browse action per user and day, dead-lettering out-of-range timestamps."""
    actions_df = set_aside(
        read_table(spark, data_dir, "user_action"), new_work_dir(spark, "dead_letters")
    )
    spans_df = daily_spans(actions_df, DEFAULT_EVENT_SETTINGS.browse_types)
    return spans_df.selectExpr("userid", "day AS browse_date", "actions", "span")


DAILY_BROWSE_SPAN_SQL = f"""WITH {ACTIONS_CTE}
SELECT userid, {DAY_EXPR} AS browse_date, count(*) AS actions, max(actiontime) - min(actiontime) AS span
FROM actions WHERE actiontype IN (2, 3, 4) GROUP BY 1, 2"""


def browse_span_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, max, min and median of each user's daily browsing time."""
    return browse_statistics(read_table(spark, data_dir, "user_action"))


BROWSE_SPAN_STATS_SQL = f"""
SELECT userid, count(*) AS browse_days, avg(span) AS action_read_mean,
       coalesce(stddev_samp(span), 0) AS action_read_std, max(span) AS action_read_max,
       min(span) AS action_read_min, median(span) AS action_read_median
FROM ({DAILY_BROWSE_SPAN_SQL}) GROUP BY userid"""


def compute_profile_totals(
    spark: SparkSession, data_dir: str, block: blocks.Block
) -> DataFrame:
    """Compute a feature block for every profile user. The block must not require a sorted action log."""
    features_df = blocks.compute_total_features(
        read_table(spark, data_dir, "user_action"), block
    )
    return join_to_spine(read_users(spark, data_dir), features_df)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile user's last and first action time and action count."""
    return compute_profile_totals(spark, data_dir, blocks.activity_block())


ACTIVITY_SUMMARY_SQL = f"WITH {ACTIONS_CTE}" + join_profiles_sql("""
SELECT userid, max(actiontime) AS last_time, min(actiontime) AS first_time, count(*) AS time_count
FROM actions GROUP BY userid""")


def horizon_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funnel steps 5, 6 and 7 in six lookback windows ending at each user's last action."""
    return blocks.compute_recency_features(
        read_table(spark, data_dir, "user_action"), blocks.horizon_count_block()
    )


HORIZON_TYPE_COUNTS_SQL = "WITH {}, {} SELECT userid, {} FROM timeline GROUP BY userid".format(
    ACTIONS_CTE,
    TIMELINE_CTE,
    ", ".join(
        f"count(*) FILTER (actiontype = {step} AND recency < {horizon}) AS action_type{step}_within_{horizon}"
        for horizon in (600, 1800, 3600, 36000, 100000, 100000000)
        for step in (5, 6, 7)
    ),
)


def funnel_step_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile user's first and last times for steps 5 to 7, and the offsets of steps 6 and 7 from 5."""
    return compute_profile_totals(
        spark,
        data_dir,
        blocks.step_bounds_block(DEFAULT_EVENT_SETTINGS.timed_steps)
        | blocks.step_contrast_block(),
    )


_STEP_BOUND_EXPRS = ", ".join(
    f"{agg}(actiontime) FILTER (actiontype = {step}) AS action_type{step}_time_{agg}"
    for step in (5, 6, 7)
    for agg in ("max", "min")
)
_CONTRAST_TEMPLATE = """
    action_type{0}_time_max - action_type5_time_max AS funnel_{0}_5_last_diff,
    action_type{0}_time_min - action_type5_time_min AS funnel_{0}_5_first_diff,
    CASE WHEN funnel_{0}_5_last_diff = 0 THEN 0
         WHEN funnel_{0}_5_first_diff = 0 THEN sign(funnel_{0}_5_last_diff) * 'inf'::DOUBLE
         ELSE funnel_{0}_5_last_diff / funnel_{0}_5_first_diff END AS funnel_{0}_5_rt,
    funnel_{0}_5_last_diff - funnel_{0}_5_first_diff AS funnel_{0}_5_dif"""
FUNNEL_STEP_CONTRASTS_SQL = f"""
SELECT *, {_CONTRAST_TEMPLATE.format(6)}, {_CONTRAST_TEMPLATE.format(7)}
FROM ({join_profiles_sql(f"SELECT userid, {_STEP_BOUND_EXPRS} FROM user_action GROUP BY userid")})"""


def type_share_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action type's share of a user's actions, pivoted into nine columns."""
    block = blocks.activity_block() | blocks.type_share_block()
    return blocks.compute_total_features(
        read_table(spark, data_dir, "user_action"), block
    ).drop("last_time", "first_time")


TYPE_SHARE_PIVOT_SQL = f"WITH {ACTIONS_CTE} SELECT userid, count(*) AS time_count, {SHARE_EXPRS} FROM actions GROUP BY userid"


def type_recency_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action type's recency relative to a profile user's last action, plus three pairwise differences."""
    return compute_profile_totals(
        spark, data_dir, blocks.type_recency_block() | blocks.recency_difference_block()
    )


TYPE_RECENCY_PIVOT_SQL = f"WITH {ACTIONS_CTE}" + join_profiles_sql(f"""
SELECT userid, {RECENCY_EXPRS}, action_last_5 - action_last_6 AS action_last_5_6,
       action_last_1 - action_last_5 AS action_last_1_5, action_last_1 - action_last_7 AS action_last_1_7
FROM actions GROUP BY userid""")


def last_event_timing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dwell time and gap of each profile user's latest action of types 1 to 6, plus the type 6 dwell ratio."""
    features_df = blocks.compute_timing_features(
        read_table(spark, data_dir, "user_action"), blocks.latest_timing_block()
    )
    return join_to_spine(read_users(spark, data_dir), features_df)


_LAST_DURATION_EXPRS = ", ".join(
    f"coalesce(arg_max_null({duration}, seq) FILTER (actiontype = {k}), 100000) AS action_{label}_{k}"
    for duration, label in (("dwell", "long"), ("gap", "gap"))
    for k in range(1, 7)
)
LAST_EVENT_TIMING_PIVOT_SQL = f"WITH {ACTIONS_CTE}, {TIMELINE_CTE}" + join_profiles_sql(
    f"""
SELECT userid, {_LAST_DURATION_EXPRS},
       CASE WHEN action_long_6 = 0 THEN 0
            ELSE coalesce(action_long_6 / nullif(avg(dwell) FILTER (actiontype = 6), 0), 'inf'::DOUBLE)
       END AS action_long_6_rt
FROM timeline WHERE actiontype BETWEEN 1 AND 6 GROUP BY userid"""
)
