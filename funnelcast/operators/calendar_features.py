"""Event features by calendar month and day: app opens and browsing time.

A year of daily features produces hundreds of columns that are 0 for nearly all users. They are
shuffled as one sparse array per user and expanded into columns only in the final projection.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from funnelcast.functions.arithmetic import summary_stats_sql
from funnelcast.functions.calendar import epoch_day, local_date, epoch_month
from funnelcast.operators.frames import named, join_to_spine, quoted
from funnelcast.operators.skew import collect_values_and_hot_keys
from funnelcast.operators.timeline import drop_incomplete_actions, filter_by_types
from funnelcast.runtime import get_shuffle_partitions
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, EventSettings

MONTH_PREFIX = "count_action_type{}_day"
DAY_PREFIX = "time_gap_action_type{}_actionTime"
BROWSE_STATISTICS = summary_stats_sql("action_read", "browse_span")

# Matches Spark's limit on distinct pivot values; enough for 27 years of daily columns.
MAX_COLUMNS = 10_000


@dataclass
class Calendar:
    """The months and days to generate feature columns for, in chronological order.

    Pass a fixed calendar to reproduce the exact columns a model was trained on. Periods are stored as NumPy
    dates, which support years beyond 9999, so a timestamp logged in milliseconds just produces extra columns.
    """

    months: Sequence[date | np.datetime64] = ()
    days: Sequence[date | np.datetime64] = ()

    def __post_init__(self) -> None:
        self.months = sorted({np.datetime64(month, "M") for month in self.months})
        self.days = sorted({np.datetime64(day, "D") for day in self.days})

    @classmethod
    def of_log(
        cls, actions: DataFrame, settings: EventSettings = DEFAULT_EVENT_SETTINGS
    ) -> "Calendar":
        """Build a calendar of the months and days with at least one app open."""
        days = _periods_with_opens(
            actions, epoch_day("actiontime", settings.zone), "D", settings
        )
        return cls(months=days, days=days)

    @classmethod
    def of_months(
        cls, actions: DataFrame, settings: EventSettings = DEFAULT_EVENT_SETTINGS
    ) -> "Calendar":
        """Build a calendar of the months with at least one app open, with no limit on distinct days."""
        return cls(
            _periods_with_opens(
                actions,
                epoch_month(epoch_day("actiontime", settings.zone)),
                "M",
                settings,
            )
        )

    @classmethod
    def of_columns(
        cls,
        column_names: Sequence[str],
        settings: EventSettings = DEFAULT_EVENT_SETTINGS,
    ) -> "Calendar":
        """Parse a calendar from the column names of a feature table or model."""

        def parse_periods(prefix: str) -> list[np.datetime64]:
            pattern = re.compile(prefix.format(settings.open_type) + r"_(-?[\d_]+)")
            date_parts = (
                match[1].split("_")
                for match in map(pattern.fullmatch, column_names)
                if match
            )
            return [
                np.datetime64("-".join(part.zfill(2) for part in parts))
                for parts in date_parts
            ]

        return cls(parse_periods(MONTH_PREFIX), parse_periods(DAY_PREFIX))

    def __or__(self, other: "Calendar") -> "Calendar":
        return Calendar([*self.months, *other.months], [*self.days, *other.days])


def _periods_with_opens(
    actions: DataFrame, period_col: Column, unit: str, settings: EventSettings
) -> list[np.datetime64]:
    periods_df = (
        filter_by_types(drop_incomplete_actions(actions), [settings.open_type])
        .select(period_col.alias("number"))
        .distinct()
    )
    return _to_datetime_periods(
        [row.number for row in periods_df.orderBy("number").take(MAX_COLUMNS + 1)], unit
    )


def _to_datetime_periods(epoch_offsets: list[int], unit: str) -> list[np.datetime64]:
    if len(epoch_offsets) > MAX_COLUMNS:
        raise ValueError(
            f"the log needs over {MAX_COLUMNS} calendar columns, too many for a table; pin a calendar"
        )
    return [np.datetime64(offset, unit) for offset in epoch_offsets]


def calendar_and_heavy_users(
    actions: DataFrame, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> tuple[Calendar, list[int]]:
    """Compute ``Calendar.of_log`` and the hashes of skewed users whose histories must be split, in one scan."""
    open_day = when(
        col("actiontype") == settings.open_type, epoch_day("actiontime", settings.zone)
    )
    epoch_days, hot_keys = collect_values_and_hot_keys(
        drop_incomplete_actions(actions), open_day, MAX_COLUMNS, ["userid"]
    )
    days = _to_datetime_periods(epoch_days, "D")
    return Calendar(months=days, days=days), hot_keys


def _format_period_unpadded(period: np.datetime64) -> str:
    return "_".join(str(int(part)) for part in re.split(r"(?<=\d)-", str(period)))


def month_column_name(
    month: np.datetime64, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> str:
    """Return the column name for a calendar month's app open count."""
    return f"{MONTH_PREFIX.format(settings.open_type)}_{_format_period_unpadded(month)}"


def day_column_name(
    day: np.datetime64, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> str:
    """Return the column name for the time between a calendar day's first and last app open."""
    return f"{DAY_PREFIX.format(settings.open_type)}_{_format_period_unpadded(day)}"


def daily_spans(
    actions: DataFrame, action_types: Iterable[int], zone: str = "UTC"
) -> DataFrame:
    """Aggregate actions of the given types per user and day: count, first time, last time and span.

    Timestamps outside the supported date range are grouped under a null day, unless already dead-lettered.
    """
    return (
        filter_by_types(drop_incomplete_actions(actions), action_types)
        .groupBy("userid", local_date("actiontime", zone).alias("day"))
        .agg(
            count("*").alias("actions"),
            F.min("actiontime").alias("first_time"),
            F.max("actiontime").alias("last_time"),
        )
        .withColumn("span", col("last_time") - col("first_time"))
    )


def build_calendar_summary(
    actions: DataFrame,
    calendar: Calendar,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
) -> DataFrame:
    """Aggregate complete actions to one row per user: monthly opens, ``open_spans`` and browsing statistics.

    ``open_spans`` is a sparse array of the days with a positive span: ``at`` is the day's 1-based calendar
    index and ``value`` is its span.
    """

    def span_sql(action_types: Iterable[int]) -> str:
        filter_clause = (
            f"FILTER (WHERE actiontype IN ({', '.join(map(str, action_types))}))"
        )
        return f"max(actiontime) {filter_clause} - min(actiontime) {filter_clause}"

    daily_df = actions.groupBy(
        "userid", epoch_day("actiontime", settings.zone).alias("day")
    ).agg(
        expr(f"count_if(actiontype = {settings.open_type}) AS opens"),
        expr(f"{span_sql([settings.open_type])} AS open_span"),
        expr(f"{span_sql(settings.browse_types)} AS browse_span"),
    )
    days_sql = ", ".join(str(day.astype(int)) for day in calendar.days)
    day_index = expr(
        f"IF(open_span > 0, int(array_position(CAST(array({days_sql}) AS array<bigint>), day)), 0)"
    )
    agg_exprs = {
        month_column_name(
            month, settings
        ): f"sum(opens) FILTER (WHERE month = {month.astype(int)})"
        for month in calendar.months
    }
    agg_exprs["open_spans"] = (
        "sort_array(collect_list(struct(at, open_span AS value)) FILTER (WHERE at > 0))"
    )
    agg_exprs["browse_days"] = "count(browse_span)"
    agg_exprs |= BROWSE_STATISTICS
    indexed_df = daily_df.withColumns(
        {"month": epoch_month(col("day")), "at": day_index}
    )
    return indexed_df.groupBy("userid").agg(*named(agg_exprs))


def join_and_pad_days(
    users: DataFrame, summary_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Join ``summary_df`` to the user spine and zero-pad ``open_spans`` to one value per calendar day."""
    leading_zeros_sql = (
        "array_repeat(0L, cell.at - 1 - coalesce(get(open_spans, i - 1).at, 0))"
    )
    dense_prefix_sql = f"flatten(transform(open_spans, (cell, i) -> array_append({leading_zeros_sql}, cell.value)))"
    trailing_zeros_sql = f"array_repeat(0L, {len(calendar.days)} - coalesce(try_element_at(open_spans, -1).at, 0))"
    padded_spans = expr(
        f"concat(coalesce({dense_prefix_sql}, array()), {trailing_zeros_sql})"
    )
    return join_to_spine(users, summary_df).withColumn("open_spans", padded_spans)


def day_columns_sql(
    calendar: Calendar, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> list[str]:
    """Return SQL expressions that expand the padded ``open_spans`` into one column per day."""
    return [
        f"get(open_spans, {i}) AS {quoted(day_column_name(day, settings))}"
        for i, day in enumerate(calendar.days)
    ]


def monthly_opens(
    users: DataFrame,
    actions: DataFrame,
    months: Sequence[date] | None = None,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
) -> DataFrame:
    """Count app opens per user, with one column per month. ``months`` defaults to those in the log."""
    calendar = (
        Calendar.of_months(actions, settings)
        if months is None
        else Calendar(months=months)
    )
    counts_df = build_calendar_summary(
        filter_by_types(drop_incomplete_actions(actions), [settings.open_type]),
        calendar,
        settings,
    )
    return join_to_spine(
        users,
        counts_df.select(
            "userid", *(month_column_name(month, settings) for month in calendar.months)
        ),
    )


def daily_open_spans(
    users: DataFrame,
    actions: DataFrame,
    days: Sequence[date] | None = None,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
) -> DataFrame:
    """Compute app open spans per user, with one column per day. ``days`` defaults to those in the log."""
    calendar = (
        Calendar.of_log(actions, settings) if days is None else Calendar(days=days)
    )
    spans_df = build_calendar_summary(
        filter_by_types(drop_incomplete_actions(actions), [settings.open_type]),
        calendar,
        settings,
    )
    # Rows get about 100x wider downstream, so stop AQE from coalescing partitions based on their current size.
    spine_df = users.repartition(get_shuffle_partitions(users.sparkSession), "userid")
    return join_and_pad_days(spine_df, spans_df, calendar).selectExpr(
        *map(quoted, users.columns), *day_columns_sql(calendar, settings)
    )


def browse_statistics(
    actions: DataFrame, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> DataFrame:
    """Compute five summary statistics of daily browsing time per user who browsed, excluding inactive days."""
    browse_df = filter_by_types(drop_incomplete_actions(actions), settings.browse_types)
    return build_calendar_summary(browse_df, Calendar(), settings).drop("open_spans")
