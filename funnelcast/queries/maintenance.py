"""Queries that initialize a store from the input tables and then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from funnelcast.operators.frames import mark_unlabelled
from funnelcast.plans.maintenance import (
    ActionStore,
    EventFeatureStore,
    TypeTotalsStore,
    upsert_labels,
    upsert_profiles,
)
from funnelcast.queries.loading import PARSED_LINES_CTE
from funnelcast.queries.shared_sql import (
    ACTIONS_CTE,
    ACTIONS_WITH_LATE_CTE,
    LATE_ACTIONS_CTE,
    MONTH_EXPR,
    TIMELINE_CTE,
    join_profiles_sql,
)
from funnelcast.runtime import checkpoint, new_work_dir
from funnelcast.schema import LABEL_COLUMN, TABLE_SCHEMAS
from funnelcast.sources.commits import AppendTable, KeyedTable
from funnelcast.sources.tables import read_table, read_users


def type_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily batch into the per-user, per-type totals, replaying the first to exercise idempotency."""
    totals_store = TypeTotalsStore(spark, new_work_dir(spark, "type_totals"))
    totals_store.create(read_table(spark, data_dir, "user_action"))
    late_actions_df = read_table(spark, data_dir, "late_action")
    batch_ids = sorted(
        batch_id
        for (batch_id,) in late_actions_df.select("delivery").distinct().collect()
    )
    for batch_id in batch_ids + batch_ids[:1]:
        totals_store.merge(
            late_actions_df.filter(col("delivery") == batch_id), batch_id
        )
    return totals_store.table.read()


TYPE_STATE_MERGE_SQL = f"""WITH {ACTIONS_CTE}, {LATE_ACTIONS_CTE}
SELECT userid, actiontype, count(*) AS actions, min(actiontime) AS first_time, max(actiontime) AS last_time,
       max(delivery) AS last_delivery
FROM (SELECT * FROM actions UNION ALL BY NAME SELECT * FROM late) GROUP BY userid, actiontype"""


def action_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored action log with late-arriving actions, and reconcile row counts per month."""
    action_store = ActionStore(spark, new_work_dir(spark, "action_store"))
    action_store.create(read_table(spark, data_dir, "user_action"))
    counts_before_df = checkpoint(
        action_store.read().groupBy("month_start").agg(count("*").alias("rows_before"))
    )
    merge_stats_df = action_store.merge(
        read_table(spark, data_dir, "late_action"), "late"
    )
    counts_after_df = (
        action_store.read().groupBy("month_start").agg(count("*").alias("rows_after"))
    )
    return (
        counts_before_df.join(merge_stats_df, "month_start", "full")
        .join(counts_after_df, "month_start", "right")
        .fillna(0)
    )


ACTION_STORE_MERGE_SQL = f"""WITH {ACTIONS_CTE}, {LATE_ACTIONS_CTE},
added AS (SELECT userid, actiontype, actiontime FROM late EXCEPT SELECT * FROM actions),
sources AS (
    SELECT actiontime, 'stored' AS source FROM actions
    UNION ALL SELECT actiontime, 'added' FROM added UNION ALL SELECT actiontime, 'late' FROM late)
SELECT {MONTH_EXPR} AS month_start, count(*) FILTER (source = 'stored') AS rows_before,
       count(*) FILTER (source = 'added') AS rows_added,
       count(*) FILTER (source = 'late') - rows_added AS rows_skipped, rows_before + rows_added AS rows_after
FROM sources GROUP BY 1"""


def event_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all event features, recompute them for users with late-arriving actions, and return selected columns."""
    users_df = read_users(spark, data_dir)
    actions_df = read_table(spark, data_dir, "user_action")
    feature_store = EventFeatureStore(spark, new_work_dir(spark, "event_features"))
    feature_store.create(users_df, actions_df)
    refreshed_users_df = feature_store.refresh(
        users_df, read_table(spark, data_dir, "late_action"), "late"
    )
    return (
        feature_store.read()
        .join(refreshed_users_df.withColumn("refreshed", lit(True)), "userid", "left")
        .select(
            "userid",
            col("refreshed").isNotNull().alias("refreshed"),
            "time_count",
            "last_time",
            "action_last_5",
            "action_type5_within_3600",
            "action_type5_long_mean",
            "action_type5_long_median",
        )
    )


_REFRESHED_FEATURES_SQL = join_profiles_sql("""
SELECT userid, count(*) AS time_count, max(actiontime) AS last_time,
       coalesce(min(recency) FILTER (actiontype = 5), 100000) AS action_last_5,
       count(*) FILTER (actiontype = 5 AND recency < 3600) AS action_type5_within_3600,
       avg(dwell) FILTER (actiontype = 5) AS action_type5_long_mean,
       median(dwell) FILTER (actiontype = 5) AS action_type5_long_median
FROM timeline GROUP BY userid""")
EVENT_FEATURE_REFRESH_SQL = f"""WITH {ACTIONS_WITH_LATE_CTE}, {TIMELINE_CTE}
SELECT userid, userid IN (SELECT userid FROM late) AS refreshed, * EXCLUDE userid FROM ({_REFRESHED_FEATURES_SQL})"""


def _create_table_with_quarantine(
    initial_df: DataFrame, table_name: str
) -> tuple[KeyedTable, AppendTable]:
    spark = initial_df.sparkSession
    work_dir = new_work_dir(spark, table_name)
    target_table = KeyedTable(
        spark, f"{work_dir}/table", ["userid"], TABLE_SCHEMAS[table_name]
    )
    target_table.replace(initial_df, "initial")
    return target_table, AppendTable(spark, f"{work_dir}/quarantine")


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles from a newer CSV export, and return every stored profile with its upsert outcome."""
    profiles_table, quarantine_table = _create_table_with_quarantine(
        read_table(spark, data_dir, "user_profile"), "user_profile"
    )
    outcomes_df = upsert_profiles(
        profiles_table,
        quarantine_table,
        read_table(spark, data_dir, "csv_line"),
        "export",
    )
    return (
        profiles_table.read()
        .join(outcomes_df, "userid", "left")
        .fillna({"outcome": "unchanged"})
    )


PROFILE_UPSERT_SQL = f"""WITH {PARSED_LINES_CTE},
offered AS (
    SELECT try_cast(v[1] AS BIGINT) AS userid, arg_max(v[2:], lineid) AS fresh
    FROM good WHERE starts_with(filename, 'userProfile') GROUP BY 1),
stored AS (SELECT userid, [gender, province, age] AS held FROM user_profile)
SELECT userid, coalesce(fresh, held)[1] AS gender, coalesce(fresh, held)[2] AS province,
       coalesce(fresh, held)[3] AS age,
       CASE WHEN held IS NULL THEN 'inserted' WHEN coalesce(fresh, held) IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN offered USING (userid)"""


def label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new labels and new users to score, and return the stored labels. A known label is never cleared."""
    initial_labels_df = mark_unlabelled(read_table(spark, data_dir, "order_future"))
    labels_table, quarantine_table = _create_table_with_quarantine(
        initial_labels_df, "order_future"
    )
    before_df = labels_table.read().withColumnRenamed(LABEL_COLUMN, "old_ordertype")
    outcomes_df = upsert_labels(
        labels_table,
        quarantine_table,
        read_table(spark, data_dir, "csv_line"),
        "export",
    )
    after_df = labels_table.read().join(before_df, "userid", "left")
    return after_df.join(outcomes_df, "userid", "left").fillna({"outcome": "unchanged"})


LABEL_UPSERT_SQL = f"""WITH {PARSED_LINES_CTE},
offered AS (
    SELECT try_cast(v[1] AS BIGINT) AS userid, arg_max(try_cast(v[2] AS INT), lineid) AS fresh
    FROM good WHERE filename = 'orderFuture_test.csv'
       OR filename = 'orderFuture_train.csv' AND trim(v[2], ' ') IN ('0', '1')
    GROUP BY 1),
stored AS (SELECT userid, coalesce(ordertype, -1) AS old_ordertype FROM order_future)
SELECT userid, coalesce(fresh, old_ordertype, -1) AS ordertype, old_ordertype,
       CASE WHEN old_ordertype IS NULL THEN 'inserted' WHEN fresh <> old_ordertype THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN offered USING (userid)"""
