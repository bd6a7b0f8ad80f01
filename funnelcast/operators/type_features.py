"""Event features that pivot per-action-type aggregates into columns.

Features are grouped into blocks, which can be combined with ``|``. Regardless of the number of blocks, the log
is aggregated once into a compact per-user summary, and the feature columns are projected from it in the final step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelcast.functions.arithmetic import (
    STATISTICS,
    safe_subtract_sql,
    summary_stats_sql,
    safe_divide_sql,
)
from funnelcast.operators.frames import named
from funnelcast.operators.timeline import (
    drop_incomplete_actions,
    get_last_action_times,
    filter_by_types,
    build_timeline,
    with_recency,
)
from funnelcast.runtime import checkpoint
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, EventSettings

TOTAL_AGGREGATES = {
    "actions": "count(*)",
    "first_time": "min(actiontime)",
    "last_time": "max(actiontime)",
}
LAST_DURATION_AGGREGATES = {"gap": "max_by(gap, seq)", "dwell": "max_by(dwell, seq)"}

# Dwell time is labelled "long" in feature column names.
DURATION_LABELS = {"dwell": "long", "gap": "gap"}


@dataclass(frozen=True)
class Block:
    """SQL expressions for a group of features and the aggregates per user and action type that they depend on.

    Feature expressions reference the user summary, whose columns share the prefix ``{0}``: ``{0}_K`` holds the
    ``measures`` for type K (null if it never occurred), and ``{0}_NAME`` holds the ``TOTAL_AGGREGATES`` over all types.
    """

    types: frozenset[int]
    measures: dict[str, str]
    features: dict[str, str]

    def __or__(self, other: "Block") -> "Block":
        return Block(
            self.types | other.types,
            self.measures | other.measures,
            self.features | other.features,
        )

    def summarise(self, timeline_df: DataFrame, prefix: str) -> DataFrame:
        """Aggregate timeline rows into one summary row per user."""
        overall_exprs = {
            "actions": "sum(actions)",
            "first_time": "min(first_time)",
            "last_time": "max(last_time)",
        }
        entries_sql = f"collect_list(struct(actiontype, struct({', '.join(self.measures)}))) {_type_filter_sql(*self.types)}"
        pivot_exprs = {
            k: f"map_from_entries({entries_sql})[{k}]" for k in sorted(self.types)
        }
        per_type_df = timeline_df.groupBy("userid", "actiontype").agg(
            *named(TOTAL_AGGREGATES | self.measures)
        )
        return _aggregate_by_user(per_type_df, overall_exprs | pivot_exprs, prefix)

    def columns(self, prefix: str) -> list[str]:
        """Return the feature SQL expressions over a summary; all evaluate to 0 for users without a summary."""
        return [
            f"IF({prefix}_actions > 0, {sql.format(prefix)}, 0) AS {name}"
            for name, sql in self.features.items()
        ]


def _type_filter_sql(*types: int) -> str:
    return f"FILTER (WHERE actiontype IN ({', '.join(map(str, types))}))"


def _aggregate_by_user(
    df: DataFrame, aggregates: dict[str | int, str], prefix: str
) -> DataFrame:
    return df.groupBy("userid").agg(
        *named({f"{prefix}_{name}": sql for name, sql in aggregates.items()})
    )


def compute_timing_features(actions: DataFrame, block: Block) -> DataFrame:
    """Compute any block's features from the full timeline, for every user with an action."""
    return build_timeline(actions, lambda df: block.summarise(df, "user")).selectExpr(
        "userid", *block.columns("user")
    )


def compute_recency_features(actions: DataFrame, block: Block) -> DataFrame:
    """Compute a block that only uses the ``recency`` of its own types, for every user with an action of any type."""
    last_times_df = checkpoint(get_last_action_times(actions))
    summary_df = block.summarise(
        with_recency(actions, sorted(block.types), last_times_df), "user"
    )
    return last_times_df.join(summary_df, "userid", "left").selectExpr(
        "userid", *block.columns("user")
    )


def compute_total_features(actions: DataFrame, block: Block) -> DataFrame:
    """Compute a block that only uses ``TOTAL_AGGREGATES`` in one unordered aggregation, on batch or streaming input."""
    pivot_exprs = {
        k: f"struct({', '.join(f'{sql} {_type_filter_sql(k)} AS {name}' for name, sql in block.measures.items())})"
        for k in sorted(block.types)
    }
    return _aggregate_by_user(
        drop_incomplete_actions(actions), TOTAL_AGGREGATES | pivot_exprs, "user"
    ).selectExpr("userid", *block.columns("user"))


def type_totals(actions: DataFrame) -> DataFrame:
    """Return the action count and the first and last action times per user and type."""
    return (
        drop_incomplete_actions(actions)
        .groupBy("userid", "actiontype")
        .agg(*named(TOTAL_AGGREGATES))
    )


def compute_duration_statistics(
    actions: DataFrame, duration: str, types: Sequence[int]
) -> DataFrame:
    """Compute five summary statistics and the non-null count of ``gap`` or ``dwell`` per user and type."""
    measures = named(
        {"measured": f"count({duration})"} | summary_stats_sql(duration, duration)
    )
    return build_timeline(
        actions,
        lambda df: filter_by_types(df, types)
        .groupBy("userid", "actiontype")
        .agg(*measures),
    )


def get_latest_per_type(actions: DataFrame) -> DataFrame:
    """Return the latest action per user and type, with its gap and dwell."""
    measures = named({"actiontime": "max(actiontime)"} | LAST_DURATION_AGGREGATES)
    return build_timeline(
        actions, lambda df: df.groupBy("userid", "actiontype").agg(*measures)
    )


def _totals(*names: str) -> dict[str, str]:
    return {name: TOTAL_AGGREGATES[name] for name in names}


def _type_measure_sql(action_type: int, measure: str, default: int = 0) -> str:
    return f"coalesce({{0}}_{action_type}.{measure}, {default})"


def activity_block() -> Block:
    """Define features for the user's last action time, first action time and action count."""
    features = {
        "last_time": "{0}_last_time",
        "first_time": "{0}_first_time",
        "time_count": "{0}_actions",
    }
    return Block(frozenset(), {}, features)


def type_share_block(settings: EventSettings = DEFAULT_EVENT_SETTINGS) -> Block:
    """Define features for each type's fraction of the user's actions."""
    features = {
        f"type_share_{k}": _type_measure_sql(k, "actions") + " / {0}_actions"
        for k in settings.types
    }
    return Block(frozenset(settings.types), _totals("actions"), features)


def _recency_sql(action_type: int, settings: EventSettings) -> str:
    return safe_subtract_sql(
        "{0}_last_time", f"{{0}}_{action_type}.last_time", settings.never
    )


def type_recency_block(settings: EventSettings = DEFAULT_EVENT_SETTINGS) -> Block:
    """Define features for the seconds between each type's latest occurrence and the user's last action."""
    features = {f"action_last_{k}": _recency_sql(k, settings) for k in settings.types}
    return Block(frozenset(settings.types), _totals("last_time"), features)


def recency_difference_block(settings: EventSettings = DEFAULT_EVENT_SETTINGS) -> Block:
    """Define recency differences between pairs of types; the ``never`` sentinel is treated as a regular number."""
    pairs = settings.recency_pairs
    features = {
        f"action_last_{a}_{b}": safe_subtract_sql(
            _recency_sql(a, settings), _recency_sql(b, settings)
        )
        for a, b in pairs
    }
    return Block(frozenset().union(*pairs), _totals("last_time"), features)


def step_bounds_block(steps: Sequence[int]) -> Block:
    """Define features for the latest and earliest time of each step, defaulting to 0 if it never occurred."""
    bounds = {"max": "last_time", "min": "first_time"}
    features = {
        f"action_type{step}_time_{bound}": _type_measure_sql(step, bounds[bound])
        for step in steps
        for bound in bounds
    }
    return Block(frozenset(steps), _totals(*bounds.values()), features)


def step_contrast_block(settings: EventSettings = DEFAULT_EVENT_SETTINGS) -> Block:
    """Define features for the lag from the entry step to each later step, by last and by first occurrence.

    A missing step defaults to time 0, so it shows up as a difference with the magnitude of an epoch timestamp.
    """
    entry_step, *later_steps = settings.timed_steps
    features = {}
    for step in later_steps:
        last_diff, first_diff = (
            safe_subtract_sql(
                _type_measure_sql(step, bound), _type_measure_sql(entry_step, bound)
            )
            for bound in ("last_time", "first_time")
        )
        diff_exprs = {
            "last_diff": last_diff,
            "first_diff": first_diff,
            "rt": safe_divide_sql(last_diff, first_diff),
            "dif": safe_subtract_sql(last_diff, first_diff),
        }
        features |= {
            f"funnel_{step}_{entry_step}_{name}": sql
            for name, sql in diff_exprs.items()
        }
    return Block(
        frozenset(settings.timed_steps), _totals("last_time", "first_time"), features
    )


def horizon_count_block(settings: EventSettings = DEFAULT_EVENT_SETTINGS) -> Block:
    """Define features that count each timed step within each horizon before the user's last action."""
    measures = {
        f"within_{horizon}": f"count_if(recency < {horizon})"
        for horizon in settings.horizons
    }
    features = {
        f"action_type{step}_{name}": _type_measure_sql(step, name)
        for name in measures
        for step in settings.timed_steps
    }
    return Block(frozenset(settings.timed_steps), measures, features)


def step_duration_block(step: int) -> Block:
    """Define five summary statistics each for a step's dwell and gap durations."""
    features = {
        f"action_type{step}_{label}_{statistic}": _type_measure_sql(
            step, f"{duration}_{statistic}"
        )
        for duration, label in DURATION_LABELS.items()
        for statistic in STATISTICS
    }
    return Block(
        frozenset([step]),
        summary_stats_sql("dwell", "dwell") | summary_stats_sql("gap", "gap"),
        features,
    )


def latest_timing_block(settings: EventSettings = DEFAULT_EVENT_SETTINGS) -> Block:
    """Define the dwell and gap of each type's latest action, plus the latest-to-mean ratio for ``dwell_ratio_step``.

    A missing type or adjacent action yields the ``never`` sentinel, but users with none of these types get all zeros.
    """
    has_any_type = " OR ".join(f"{{0}}_{k} IS NOT NULL" for k in settings.latest_types)
    features = {
        f"action_{label}_{k}": f"IF({has_any_type}, {_type_measure_sql(k, duration, settings.never)}, 0)"
        for duration, label in DURATION_LABELS.items()
        for k in settings.latest_types
    }
    step = settings.dwell_ratio_step
    features[f"action_long_{step}_rt"] = safe_divide_sql(
        features[f"action_long_{step}"], _type_measure_sql(step, "usual_dwell")
    )
    return Block(
        frozenset(settings.latest_types),
        LAST_DURATION_AGGREGATES | {"usual_dwell": "avg(dwell)"},
        features,
    )


def combined_step_block(settings: EventSettings = DEFAULT_EVENT_SETTINGS) -> Block:
    """Combine all features that depend only on the timed steps; all are 0 for users with no such steps."""
    block = horizon_count_block(settings)
    for step in settings.timed_steps:
        block |= step_duration_block(step) | step_bounds_block([step])
    return block | step_contrast_block(settings)
