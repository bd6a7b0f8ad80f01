"""Point-in-time event features as of the end of each month, for training on historical dates.

Rather than reprocessing the log for each snapshot, it is aggregated once to one row per user and month.
These rows are then accumulated and forward-filled through the months in which the user was inactive.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lead,
    lit,
    unix_date,
)

from funnelcast.functions.calendar import SECONDS_PER_DAY, epoch_day, month_start
from funnelcast.operators.frames import named
from funnelcast.operators.skew import lookup_join
from funnelcast.operators.timeline import drop_incomplete_actions, filter_by_types
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, EventSettings

# Ensures that the lookback window extends no further than the previous month.
MAX_HORIZON_SECONDS = 28 * SECONDS_PER_DAY - 3600


def _first_snapshot_date(epoch_seconds: Column | str, zone: str) -> Column:
    return add_months(month_start(epoch_seconds, zone), 1)


def get_snapshot_dates(actions: DataFrame, zone: str = "UTC") -> list[np.datetime64]:
    """Return the day after each month with any activity, as NumPy dates to support the years of outlier timestamps."""
    epoch_days_df = (
        drop_incomplete_actions(actions)
        .select(unix_date(_first_snapshot_date("actiontime", zone)))
        .dropna()
        .distinct()
    )
    return sorted(np.datetime64(day, "D") for (day,) in epoch_days_df.collect())


def build_monthly_snapshots(
    actions: DataFrame,
    dates: Sequence[date | np.datetime64] | None = None,
    horizon: int = 3600,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
) -> DataFrame:
    """Compute activity, share, recency and ``horizon`` features per ``as_of`` date for each user active before it.

    Each of ``dates`` must be the first day of a month; the default comes from ``get_snapshot_dates``. Timestamps
    that cannot be represented as dates have no snapshot, so route those actions to dead letters first.
    """
    if horizon > MAX_HORIZON_SECONDS:
        raise ValueError(
            f"the horizon must be shorter than a month, not {horizon} seconds"
        )
    dates = np.unique(
        np.array(
            get_snapshot_dates(actions, settings.zone) if dates is None else dates,
            "datetime64[D]",
        )
    )
    if (dates != dates.astype("datetime64[M]")).any():
        raise ValueError("snapshots are taken on the first day of a month")
    epoch_days = dates.astype(int).tolist()
    cutoff_day = max(epoch_days, default=0)
    # The first filter is valid in any time zone and allows predicate pushdown to the file scan.
    history_df = drop_incomplete_actions(actions).filter(
        col("actiontime") < (cutoff_day + 1) * SECONDS_PER_DAY
    )
    history_df = history_df.filter(epoch_day("actiontime", settings.zone) < cutoff_day)

    monthly_df = _aggregate_by_month(history_df, settings)
    recent_counts_df = _count_recent_steps(history_df, monthly_df, horizon, settings)
    recent_count_columns = recent_counts_df.columns[2:]

    user_window = Window.partitionBy("userid").orderBy("since")
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    total_actions = F.sum("actions").over(running_window)
    last_time = col("last_time")
    features = {
        "time_count": total_actions,
        "first_time": F.min("earliest").over(running_window),
        "last_time": last_time,
    }
    for k in settings.types:
        features[f"type_share_{k}"] = (
            F.sum(f"actions_{k}").over(running_window) / total_actions
        )
    for k in settings.types:
        features[f"action_last_{k}"] = coalesce(
            last_time - F.max(f"latest_{k}").over(running_window), lit(settings.never)
        )
    features |= {name: coalesce(name, lit(0)) for name in recent_count_columns}

    effective_dates = F.filter(
        array(*(date_from_unix_date(lit(day)) for day in epoch_days)).cast(
            "array<date>"
        ),
        lambda as_of: (as_of >= col("since"))
        & coalesce(as_of < col("until"), lit(True)),
    )
    return (
        monthly_df.join(recent_counts_df, ["userid", "since"], "left")
        .select(
            "userid",
            "since",
            lead("since").over(user_window).alias("until"),
            *named(features),
        )
        .select(explode(effective_dates).alias("as_of"), "userid", *features)
    )


def _aggregate_by_month(actions: DataFrame, settings: EventSettings) -> DataFrame:
    """Aggregate actions per user and month; ``since`` is the first snapshot date that includes the month."""
    measures = {
        "actions": count("*"),
        "earliest": F.min("actiontime"),
        "last_time": F.max("actiontime"),
    }
    for k in settings.types:
        measures[f"actions_{k}"] = f"count_if(actiontype = {k})"
        measures[f"latest_{k}"] = f"max(actiontime) FILTER (WHERE actiontype = {k})"
    since = _first_snapshot_date("actiontime", settings.zone).alias("since")
    return actions.groupBy("userid", since).agg(*named(measures))


def _count_recent_steps(
    actions: DataFrame, monthly_df: DataFrame, horizon: int, settings: EventSettings
) -> DataFrame:
    """Count steps within the horizon before a user's last action of each month, which may span the previous month."""
    candidate_dates = [
        _first_snapshot_date(col("actiontime") + offset, settings.zone)
        for offset in (0, horizon - 1)
    ]
    candidates_df = filter_by_types(actions, settings.timed_steps).withColumn(
        "since", explode(array_distinct(array(*candidate_dates)))
    )
    counts = {
        f"action_type{k}_within_{horizon}": f"count_if(actiontype = {k})"
        for k in settings.timed_steps
    }
    return (
        lookup_join(
            candidates_df,
            monthly_df.select("userid", "since", "last_time"),
            ["userid", "since"],
            "inner",
        )
        .filter(col("last_time") - col("actiontime") < horizon)
        .groupBy("userid", "since")
        .agg(*named(counts))
    )
