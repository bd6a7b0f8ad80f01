"""Order funnel analysis: skipped steps and the activity preceding each order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
)

from funnelcast.operators.skew import (
    RUNNING_MAX,
    RUNNING_SUM,
    lookup_join,
    running_by_second,
    estimate_num_partitions,
)
from funnelcast.operators.timeline import (
    drop_incomplete_actions,
    get_last_action_times,
    filter_by_types,
    with_recency,
)
from funnelcast.schema import ACTION_COLUMNS, DEFAULT_EVENT_SETTINGS, EventSettings


def filter_recent_steps(
    actions: DataFrame, horizon: int, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> DataFrame:
    """Return the timed funnel steps less than ``horizon`` seconds before the user's last action of any type."""
    return with_recency(
        actions, settings.timed_steps, get_last_action_times(actions)
    ).filter(col("recency") < horizon)


def find_funnel_gaps(
    actions: DataFrame, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> DataFrame:
    """Count actions whose session lacks the preceding step, per user and step, with the first such time.

    A session starts when the app is opened, so an action is a gap if the preceding step has not
    occurred since the latest app open. Events in the same second are ordered with the app open
    first, followed by the steps in funnel order.
    """
    tracked_types = (settings.open_type, *settings.funnel)
    agg_exprs = {
        f"count_{k}": f"count_if(actiontype = {k})" for k in settings.funnel[1:]
    }
    agg_exprs |= {
        f"time_{k}": f"max(actiontime) FILTER (WHERE actiontype = {k})"
        for k in tracked_types[:-1]
    }
    per_second_df = running_by_second(
        filter_by_types(drop_incomplete_actions(actions), tracked_types),
        "userid",
        "actiontime",
        agg_exprs,
        running={f"time_{k}": RUNNING_MAX for k in tracked_types[:-1]},
    )
    last_open_time = col(f"time_{settings.open_type}_so_far")
    step_structs = []
    for prev_step, step in zip(settings.funnel, settings.funnel[1:]):
        prev_step_time = col(f"time_{prev_step}_so_far")
        is_gap = coalesce(prev_step_time < last_open_time, prev_step_time.isNull())
        step_structs.append(
            struct(
                lit(step).alias("actiontype"),
                col(f"count_{step}").alias("copies"),
                is_gap.alias("hole"),
            )
        )
    return (
        per_second_df.select("userid", "actiontime", inline(array(*step_structs)))
        .filter("copies > 0")
        .groupBy("userid", "actiontype")
        .agg(
            F.sum("copies").alias("actions"),
            expr("sum(IF(hole, copies, 0)) AS holes"),
            expr("min(actiontime) FILTER (WHERE hole) AS first_hole_time"),
        )
    )


def steps_before_orders(
    orders: DataFrame,
    actions: DataFrame,
    settings: EventSettings = DEFAULT_EVENT_SETTINGS,
) -> DataFrame:
    """Count the user's timed funnel steps in the lookback window ending at each order, for every horizon.

    To avoid a range join between orders and actions, window boundaries are unioned with the actions
    as marker rows, and each count is the difference between the running totals at two markers.
    The partition count for aggregating markers and joining them to orders scales with order volume.
    """
    count_cols = {step: f"type{step}_count" for step in settings.timed_steps}
    lookbacks = (0, *settings.horizons)
    markers_df = orders.select(
        "userid",
        "ordertime",
        posexplode(lit(list(lookbacks))).alias("marker", "look_back"),
    ).selectExpr(
        "userid",
        "ordertime - look_back AS actiontime",
        "shiftleft(1L, marker) AS markers",
    )
    steps_df = filter_by_types(
        drop_incomplete_actions(actions), settings.timed_steps
    ).select(*ACTION_COLUMNS)
    count_exprs = {
        name: f"count_if(actiontype = {step})" for step, name in count_cols.items()
    }
    per_second_df = running_by_second(
        steps_df.unionByName(markers_df, allowMissingColumns=True),
        "userid",
        "actiontime",
        measures=count_exprs | {"markers": "bit_or(markers)"},
        running=dict.fromkeys(count_cols.values(), RUNNING_SUM),
    )

    def horizon_counts_sql(horizon: int) -> str:
        diff_exprs = (
            f"max({name}_so_far) - max({name}_so_far) FILTER (WHERE look_back = {horizon}) AS {name}"
            for name in count_cols.values()
        )
        return f"struct({horizon}L AS horizon, {', '.join(diff_exprs)})"

    horizon_counts_df = (
        per_second_df.filter("markers IS NOT NULL")
        .select("*", posexplode(lit(list(lookbacks))).alias("marker", "look_back"))
        .filter("bit_get(markers, marker) = 1")
        .withColumn("ordertime", expr("actiontime + look_back"))
        .repartition(estimate_num_partitions(markers_df), "userid", "ordertime")
        .groupBy("userid", "ordertime")
        .agg(
            expr(
                f"array({', '.join(map(horizon_counts_sql, settings.horizons))}) AS horizons"
            )
        )
    )
    return (
        lookup_join(
            orders.select("orderid", "userid", "ordertime"),
            horizon_counts_df,
            ["userid", "ordertime"],
        )
        .select("orderid", "userid", inline_outer("horizons"))
        .select("orderid", "horizon", "userid", *count_cols.values())
    )
