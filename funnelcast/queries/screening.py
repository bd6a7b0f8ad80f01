"""Feature screening queries covering density, distribution, predictive power and drift."""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.operators import type_features as blocks
from funnelcast.operators.frames import (
    unpivot_features,
    filter_labelled,
    create_small_dataframe,
)
from funnelcast.operators.ranking import roc_auc
from funnelcast.operators.sketches import (
    estimate_percentiles,
    estimate_timing_medians,
    estimate_users_per_type,
)
from funnelcast.plans.loading import ParsedExport
from funnelcast.plans.monitoring import feature_drift, fixed_event_features
from funnelcast.queries.event_features import compute_profile_totals
from funnelcast.queries.shared_sql import (
    ACTIONS_CTE,
    SCREENED_FEATURES_CTE,
    grouped_auc_sql,
)
from funnelcast.runtime import new_work_dir
from funnelcast.schema import LABEL_COLUMN
from funnelcast.sources.csv_export import unpack_lines
from funnelcast.sources.tables import read_table, read_users

DRIFT_TABLES = ("user_profile", "user_action")


def _build_screening_features(spark: SparkSession, data_dir: str) -> DataFrame:
    block = (
        blocks.activity_block()
        | blocks.type_share_block()
        | blocks.type_recency_block()
    )
    return compute_profile_totals(spark, data_dir, block).drop(
        "first_time", "last_time"
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each activity, share and recency feature."""
    features_df = _build_screening_features(spark, data_dir)
    labelled_df = features_df.join(
        filter_labelled(read_table(spark, data_dir, "order_future")), "userid"
    )
    auc_df = roc_auc(
        unpivot_features(labelled_df, ["userid", LABEL_COLUMN], "score", "double"),
        ["feature"],
        LABEL_COLUMN,
    )
    feature_names_df = create_small_dataframe(
        spark,
        [(name,) for name in features_df.drop("userid").columns],
        "feature string",
    )
    return feature_names_df.join(auc_df, "feature", "left").fillna(
        0, subset=["positives", "negatives"]
    )


FEATURE_AUC_SCREEN_SQL = f"""WITH {ACTIONS_CTE}, {SCREENED_FEATURES_CTE},
scored AS (SELECT feature, score, ordertype AS label FROM cells JOIN order_future USING (userid) WHERE label IN (0, 1))
SELECT feature, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT unnest(['time_count'] || flatten([['type_share_' || k, 'action_last_' || k] FOR k IN range(1, 10)]))
          AS feature)
LEFT JOIN ({grouped_auc_sql("feature")}) USING (feature)"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the activity, share and recency features for use as bin edges."""
    return estimate_percentiles(
        _build_screening_features(spark, data_dir).drop("userid")
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each action type, per month and overall."""
    return estimate_users_per_type(read_table(spark, data_dir, "user_action"))


def approx_timing_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's median dwell time and gap for funnel steps 5, 6 and 7."""
    return estimate_timing_medians(read_table(spark, data_dir, "user_action"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each fixed event feature between the input tables and the newer export."""
    export = unpack_lines(
        read_table(spark, data_dir, "csv_line"),
        new_work_dir(spark, "export"),
        DRIFT_TABLES,
    )
    parsed_export = ParsedExport.of(export, DRIFT_TABLES)
    return feature_drift(
        fixed_event_features(
            read_users(spark, data_dir), read_table(spark, data_dir, "user_action")
        ),
        fixed_event_features(
            parsed_export.table("user_profile").select("userid").distinct(),
            parsed_export.table("user_action"),
        ),
    )
