"""Streaming jobs whose results can depend on a user's full action history.

An unbounded history is too large for a single state-store value, so each batch is appended to a
Parquet archive bucketed by user. Stored results are updated incrementally from the batch alone
where possible, and the archive is read only for the remaining users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from funnelcast.operators.frames import union_all
from funnelcast.operators.skew import lookup_join
from funnelcast.operators.timeline import drop_incomplete_actions, filter_by_types
from funnelcast.operators.type_features import get_latest_per_type
from funnelcast.runtime import checkpoint
from funnelcast.schema import (
    ACTION_COLUMNS,
    DEFAULT_EVENT_SETTINGS,
    TABLE_SCHEMAS,
    EventSettings,
)
from funnelcast.sources.commits import AppendTable, KeyedTable
from funnelcast.streaming.jobs import StreamJob, foreach_batch_writer


def maintain_horizon_counts(
    actions: DataFrame, job_dir: str, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> StreamJob:
    """Maintain per-user counts of timed steps within each horizon, measured back from the user's latest action."""
    spark = actions.sparkSession
    count_specs = {
        f"type{step}_within_{horizon}": (step, horizon)
        for horizon in settings.horizons
        for step in settings.timed_steps
    }
    schema = ", ".join(
        f"{name} bigint" for name in ("userid", "first_time", "last_time", *count_specs)
    )
    table = KeyedTable(spark, f"{job_dir}/table", ["userid"], schema)
    archive = AppendTable(
        spark, f"{job_dir}/archive", TABLE_SCHEMAS["user_action"], bucket_key="userid"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_steps = filter_by_types(batch_df, settings.timed_steps)
        archive.append(new_steps, tag)
        time_aggs = F.min("actiontime").alias("oldest"), F.max("actiontime").alias(
            "newest"
        )
        time_bounds = checkpoint(batch_df.groupBy("userid").agg(*time_aggs))
        user_state = checkpoint(
            time_bounds.join(
                table.lookup(time_bounds.select("userid")), "userid", "left"
            ).selectExpr(
                "userid",
                "least(first_time, oldest) AS first_time",
                "last_time AS was",
                "greatest(last_time, newest) AS now",
                *count_specs,
            )
        )
        archived_steps = archive.lookup(
            user_state.filter(_steps_may_expire_sql(count_specs)).select("userid"),
            without=tag,
        )
        steps = new_steps.withColumn("arrived", lit(True)).unionByName(
            archived_steps.withColumn("arrived", lit(False))
        )
        table.upsert(_update_horizon_counts(user_state, steps, count_specs), tag)

    def read_result() -> DataFrame:
        horizon_structs = (
            f"struct({horizon}L AS horizon, last_time, "
            + ", ".join(
                f"type{step}_within_{horizon} AS type{step}_count"
                for step in settings.timed_steps
            )
            + ")"
            for horizon in settings.horizons
        )
        return table.read().selectExpr(
            "userid", f"inline(array({', '.join(horizon_structs)}))"
        )

    writer = foreach_batch_writer(
        drop_incomplete_actions(actions).select(*ACTION_COLUMNS),
        job_dir,
        table,
        process_batch,
    )
    return StreamJob(spark, writer, read_result)


def _steps_may_expire_sql(count_specs: dict[str, tuple[int, int]]) -> str:
    """Return a SQL predicate matching users whose previously counted steps may have expired.

    It holds when a non-empty window has advanced by less than its length and no longer covers the user's first action.
    """
    return " OR ".join(
        f"({name} > 0 AND now - was BETWEEN 1 AND {horizon - 1} AND now - first_time >= {horizon})"
        for name, (_, horizon) in count_specs.items()
    )


def _update_horizon_counts(
    user_state: DataFrame, steps: DataFrame, count_specs: dict[str, tuple[int, int]]
) -> DataFrame:
    """Update each sliding-window count by adding new steps inside the window and subtracting expired ones.

    If a window has advanced by at least its full length, all old steps have expired and its count restarts from 0.
    """
    delta_aggs, count_exprs = {}, []
    for name, (step, horizon) in count_specs.items():
        in_window = f"now - actiontime < {horizon}"
        windows_overlap = f"now - was < {horizon}"
        expired = f"NOT arrived AND {windows_overlap} AND was - actiontime < {horizon} AND NOT {in_window}"
        delta_aggs[name] = expr(
            f"sum(CASE WHEN arrived AND {in_window} THEN 1 WHEN {expired} THEN -1 END) FILTER (WHERE actiontype = {step})"
        ).alias(f"{name}_change")
        count_exprs.append(
            f"IF({windows_overlap}, {name}, 0) + coalesce({name}_change, 0) AS {name}"
        )
    deltas = (
        lookup_join(
            steps, user_state.select("userid", "was", "now"), ["userid"], "inner"
        )
        .groupBy("userid")
        .agg(*delta_aggs.values())
    )
    return user_state.join(deltas, "userid", "left").selectExpr(
        "userid", "first_time", "now AS last_time", *count_exprs
    )


def maintain_latest_timings(
    actions: DataFrame, job_dir: str, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> StreamJob:
    """Maintain each user's latest action per type, with its gap and dwell time.

    Actions newer than all of a user's stored actions need only the last stored one as their
    predecessor. The archive is read only for users with out-of-order actions.
    """
    spark = actions.sparkSession
    schema = TABLE_SCHEMAS["user_action"]
    table = KeyedTable(
        spark,
        f"{job_dir}/table",
        ["userid", "actiontype"],
        f"{schema}, gap bigint, dwell bigint",
    )
    archive = AppendTable(spark, f"{job_dir}/archive", schema, bucket_key="userid")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        archive.append(batch_df, tag)
        min_times = checkpoint(
            batch_df.groupBy("userid").agg(F.min("actiontime").alias("oldest"))
        )
        last_actions = checkpoint(
            table.lookup(min_times.select("userid"))
            .filter("dwell IS NULL")
            .join(min_times, "userid")
        )
        in_order = last_actions.filter("actiontime < oldest")
        out_of_order = last_actions.filter("actiontime >= oldest")
        action_dfs = [batch_df, in_order.select(*ACTION_COLUMNS)]
        if not out_of_order.isEmpty():
            action_dfs.append(
                checkpoint(archive.lookup(out_of_order.select("userid"), without=tag))
            )
        updates = (
            get_latest_per_type(union_all(action_dfs))
            .join(
                in_order.select("userid", col("gap").alias("tail_gap")),
                "userid",
                "left",
            )
            .select(*ACTION_COLUMNS, coalesce("gap", "tail_gap").alias("gap"), "dwell")
        )
        table.upsert(updates, tag)

    return StreamJob(
        spark,
        foreach_batch_writer(
            drop_incomplete_actions(actions).select(*ACTION_COLUMNS),
            job_dir,
            table,
            process_batch,
        ),
        lambda: filter_by_types(table.read(), settings.latest_types),
    )
