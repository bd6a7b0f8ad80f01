"""Build the event features of the feature table by aggregating the action log to one row per user.

There are 104 fixed features, plus one per month and one per day of the calendar, which is inferred from
the log unless provided. Actions of regular (non-hot) users are shuffled and sorted once, by user; all
downstream aggregations and joins reuse that partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from funnelcast.operators import calendar_features as by_calendar
from funnelcast.operators import type_features as by_type
from funnelcast.operators.calendar_features import Calendar, calendar_and_heavy_users
from funnelcast.operators.columns import FEATURE_NAMES_KEY, assemble_sparse_features
from funnelcast.operators.frames import join_to_spine, quoted
from funnelcast.operators.skew import filter_by_keys, size_aware_join
from funnelcast.operators.timeline import drop_incomplete_actions, build_timeline
from funnelcast.runtime import checkpoint
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, EventSettings

DAILY_SPANS_COLUMN = "open_spans"


def event_features(
    users: DataFrame,
    actions: DataFrame,
    calendar: Calendar | None = None,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
    hot_user_hashes: list[int] | None = None,
    list_days: bool = False,
) -> DataFrame:
    """Return ``users`` with all event features appended, defaulting to 0 for users without actions.

    Passing both results of ``calendar_and_heavy_users`` avoids an upfront scan of the log. With ``list_days``,
    the hundreds of daily features stay in a single sparse column, ``DAILY_SPANS_COLUMN``, from which
    ``assemble_sparse_features`` builds the same vectors.
    """
    if calendar is None:
        calendar, hot_user_hashes = calendar_and_heavy_users(actions, settings)
    summary_df = _build_user_summary(actions, calendar, settings, hot_user_hashes)
    if list_days:
        select_exprs = *map(quoted, users.columns), *_build_feature_exprs(
            calendar, settings, [DAILY_SPANS_COLUMN]
        )
        day_feature_names = [
            by_calendar.day_column_name(day, settings) for day in calendar.days
        ]
        return (
            join_to_spine(users, summary_df)
            .selectExpr(*select_exprs)
            .withMetadata(DAILY_SPANS_COLUMN, {FEATURE_NAMES_KEY: day_feature_names})
        )
    joined_df = by_calendar.join_and_pad_days(users, summary_df, calendar)
    day_exprs = by_calendar.day_columns_sql(calendar, settings)
    return joined_df.selectExpr(
        *map(quoted, users.columns),
        *_build_feature_exprs(calendar, settings, day_exprs)
    )


def update_event_features(
    previous_features: DataFrame,
    users: DataFrame,
    actions: DataFrame,
    new_actions: DataFrame,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
) -> DataFrame:
    """Incrementally update ``previous_features``, the same users' ``event_features`` from before ``new_actions``.

    A user's features depend only on their own actions, so users with new actions are recomputed from their full
    history in ``actions``, which includes ``new_actions``. Other users keep their values, with 0 for new months and days.
    """
    affected_user_ids = checkpoint(
        drop_incomplete_actions(new_actions).select("userid").distinct()
    )
    calendar = Calendar.of_columns(
        previous_features.columns, settings
    ) | Calendar.of_log(new_actions, settings)
    affected_users = users.join(affected_user_ids, "userid", "semi").selectExpr(
        *map(quoted, users.columns)
    )
    recomputed_df = event_features(
        affected_users,
        checkpoint(filter_by_keys(actions, affected_user_ids)),
        calendar,
        settings,
    )
    new_column_defaults = dict.fromkeys(
        set(recomputed_df.columns) - set(previous_features.columns),
        lit(0).cast("bigint"),
    )
    return recomputed_df.unionByName(
        size_aware_join(
            previous_features, affected_user_ids, ["userid"], "left_anti"
        ).withColumns(new_column_defaults)
    )


def build_event_vectors(
    users: DataFrame,
    actions: DataFrame,
    calendar: Calendar | None = None,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
) -> DataFrame:
    """Return ``users`` with the event features assembled into sparse vectors, without creating a column per day."""
    features_df = event_features(users, actions, calendar, settings, list_days=True)
    return assemble_sparse_features(
        features_df, features_df.columns[len(users.columns) :]
    )


def _per_type_block(settings: EventSettings) -> by_type.Block:
    return (
        by_type.type_share_block(settings)
        | by_type.type_recency_block(settings)
        | by_type.recency_difference_block(settings)
    )


def _build_user_summary(
    actions: DataFrame,
    calendar: Calendar,
    settings: EventSettings,
    hot_user_hashes: list[int] | None,
) -> DataFrame:
    step_block = by_type.combined_step_block(settings)
    latest_block = by_type.latest_timing_block(settings)
    needs_timing = col("actiontype").isin(
        *settings.timed_steps, settings.dwell_ratio_step
    ) | col("may_be_latest")

    def summarise(timeline_df: DataFrame) -> DataFrame:
        # Only the timing branch needs ordering. Its medians do not support codegen, so filter its input to a minimum.
        return (
            by_calendar.build_calendar_summary(timeline_df, calendar, settings)
            .join(
                (step_block | latest_block).summarise(
                    timeline_df.filter(needs_timing), "_timed"
                ),
                "userid",
                "left",
            )
            .join(
                (_per_type_block(settings) | by_type.activity_block()).summarise(
                    timeline_df, "_totals"
                ),
                "userid",
                "left",
            )
        )

    return build_timeline(actions, summarise, settings.latest_types, hot_user_hashes)


def _build_feature_exprs(
    calendar: Calendar, settings: EventSettings, day_exprs: list[str]
) -> list[str]:
    """Return the SQL expressions that select all features from the user summary, in output order."""
    return [
        *(
            quoted(by_calendar.month_column_name(month, settings))
            for month in calendar.months
        ),
        *day_exprs,
        *by_calendar.BROWSE_STATISTICS,
        *by_type.combined_step_block(settings).columns("_timed"),
        *_per_type_block(settings).columns("_totals"),
        *by_type.latest_timing_block(settings).columns("_timed"),
        *by_type.activity_block().columns("_totals"),
    ]
