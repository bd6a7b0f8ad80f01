"""Queries that prepare user data for training: categorical encoding, dictionaries, feature vectors and random splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from funnelcast.functions.draws import assign_fold, assign_holdout_split
from funnelcast.operators import type_features as blocks
from funnelcast.operators.columns import assemble_sparse_features, to_dense_features
from funnelcast.operators.encoding import fit_dictionary, index_values, rank_codes
from funnelcast.operators.frames import filter_labelled, mark_unlabelled, join_to_spine
from funnelcast.plans.profile_table import export_fields
from funnelcast.plans.reviews import CATEGORICAL_FIELDS, build_user_fields
from funnelcast.queries.shared_sql import ACTIONS_CTE, DICTIONARY_CTE, FIELD_VALUES_CTE
from funnelcast.runtime import checkpoint, new_work_dir
from funnelcast.schema import LABEL_COLUMN, UNLABELLED
from funnelcast.sources.sinks import write_parquet
from funnelcast.sources.tables import read_inputs, read_modelled_users, read_table


def categorical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user in the label table with their label and six categorical fields, ``empty`` where missing."""
    inputs = read_inputs(spark, data_dir)
    return build_user_fields(
        read_table(spark, data_dir, "order_future"),
        inputs.profiles,
        inputs.comments,
        inputs.orders,
    )


CATEGORICAL_FIELDS_SQL = f"""WITH {FIELD_VALUES_CTE}
SELECT userid, ordertype, coalesce(COLUMNS(* EXCLUDE (userid, ordertype)), 'empty')
FROM order_future LEFT JOIN described USING (userid)"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each of the six categorical fields as the rank of its value in sorted order."""
    fields_df = checkpoint(
        mark_unlabelled(categorical_fields(spark, data_dir)).withColumnRenamed(
            LABEL_COLUMN, "label"
        )
    )
    return rank_codes(
        fields_df, CATEGORICAL_FIELDS, fit_dictionary(fields_df, CATEGORICAL_FIELDS)
    )


LABEL_ENCODE_SQL = f"""WITH {FIELD_VALUES_CTE}
SELECT userid, coalesce(ordertype, -1) AS label,
       {", ".join(f"max(code) FILTER (field = {index})::INT AS {name}_code" for index, name in enumerate(CATEGORICAL_FIELDS))}
FROM (SELECT *, dense_rank() OVER (PARTITION BY field ORDER BY field_value) - 1 AS code FROM field_values)
GROUP BY userid, ordertype"""


def field_aware_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write the dictionary that maps every value of the six fields to a global feature index."""
    return write_parquet(
        fit_dictionary(categorical_fields(spark, data_dir), CATEGORICAL_FIELDS),
        new_work_dir(spark, "dictionary"),
    )


FIELD_AWARE_INDEX_SQL = f"""WITH {FIELD_VALUES_CTE}, {DICTIONARY_CTE}
SELECT field, {list(CATEGORICAL_FIELDS)}[field + 1] AS field_name, field_value, feature_index, users FROM dictionary"""


def stored_dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unlabelled users with a persisted dictionary fitted on labelled users only."""
    fields_df = checkpoint(categorical_fields(spark, data_dir))
    dictionary_df = write_parquet(
        fit_dictionary(filter_labelled(fields_df), CATEGORICAL_FIELDS),
        new_work_dir(spark, "dictionary"),
    )
    return index_values(
        fields_df.filter(col(LABEL_COLUMN).isNull()).drop(LABEL_COLUMN),
        CATEGORICAL_FIELDS,
        dictionary_df,
    )


STORED_DICTIONARY_ENCODE_SQL = f"""WITH {FIELD_VALUES_CTE},
fitted AS (
    SELECT field, field_value, row_number() OVER (ORDER BY field, field_value) - 1 AS feature_index
    FROM field_values WHERE ordertype IN (0, 1) GROUP BY field, field_value)
SELECT userid, field, field_value, feature_index
FROM field_values LEFT JOIN fitted USING (field, field_value) WHERE ordertype IS NULL"""


def field_aware_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training, validation and scoring sets as ``field:index:value`` text, and return the scoring set."""
    fields_df = mark_unlabelled(categorical_fields(spark, data_dir))
    return export_fields(fields_df, new_work_dir(spark, "field_export"))["scoring"]


FIELD_AWARE_EXPORT_SQL = f"""WITH {FIELD_VALUES_CTE}, {DICTIONARY_CTE}
SELECT coalesce(ordertype, -1) || string_agg(' ' || field || ':' || feature_index || ':1', '' ORDER BY field) AS line
FROM field_values JOIN dictionary USING (field, field_value) GROUP BY userid, ordertype"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a dense vector of finite activity, share and funnel features for each training or scoring user."""
    share_block = blocks.type_share_block()
    features_df = blocks.compute_total_features(
        read_table(spark, data_dir, "user_action"),
        blocks.activity_block() | share_block | blocks.step_contrast_block(),
    )
    feature_names = [
        "time_count",
        "first_time",
        "last_time",
        *share_block.features,
        "funnel_6_5_rt",
        "funnel_7_5_rt",
    ]
    return to_dense_features(
        assemble_sparse_features(
            join_to_spine(read_modelled_users(spark, data_dir), features_df),
            feature_names,
        )
    ).select(
        "userid",
        when(col(LABEL_COLUMN) == UNLABELLED, "test")
        .otherwise("train")
        .alias("dataset"),
        col(LABEL_COLUMN).alias("label"),
        "features",
    )


_STEP_TIME_DIFF_TEMPLATE = "(ifnull({0}(actiontime) FILTER (actiontype = {1}), 0) - ifnull({0}(actiontime) FILTER (actiontype = 5), 0))"
_RATIO_TEMPLATE = "coalesce({0} / nullif({1}, 0), sign({0}) * 1e30)"
_RATIO_EXPRS = ", ".join(
    _RATIO_TEMPLATE.format(
        _STEP_TIME_DIFF_TEMPLATE.format("max", step),
        _STEP_TIME_DIFF_TEMPLATE.format("min", step),
    )
    for step in (6, 7)
)
ASSEMBLE_FEATURES_SQL = f"""WITH {ACTIONS_CTE}
SELECT userid, if(ordertype IS NULL, 'test', 'train') AS dataset, coalesce(ordertype, -1) AS label,
       [count(actiontime), coalesce(min(actiontime), 0), coalesce(max(actiontime), 0),
        {", ".join(f"count(*) FILTER (actiontype = {k}) / count(*)" for k in range(1, 10))},
        {_RATIO_EXPRS}]::DOUBLE[] AS features
FROM user_profile JOIN order_future USING (userid) LEFT JOIN actions USING (userid)
WHERE coalesce(ordertype, 0) IN (0, 1) GROUP BY userid, ordertype"""

_UNIFORM_HASH_TEMPLATE = "('0x' || md5('{}:' || userid)[:8])::BIGINT / 4294967296"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the labelled users into about 70% training and 30% validation."""
    labelled_users = filter_labelled(
        read_table(spark, data_dir, "order_future")
    ).withColumnRenamed(LABEL_COLUMN, "label")
    return labelled_users.withColumn("side", assign_holdout_split("userid"))


HOLDOUT_SPLIT_SQL = f"""
SELECT userid, ordertype AS label, if({_UNIFORM_HASH_TEMPLATE.format(0)} < 0.7, 'train', 'validation') AS side
FROM order_future WHERE ordertype IN (0, 1)"""


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each labelled user to one of two cross-validation folds."""
    labelled_users = filter_labelled(
        read_table(spark, data_dir, "order_future")
    ).withColumnRenamed(LABEL_COLUMN, "label")
    return labelled_users.withColumn("fold", assign_fold("userid"))


KFOLD_ASSIGN_SQL = f"""
SELECT userid, ordertype AS label, floor({_UNIFORM_HASH_TEMPLATE.format(2018)} * 2)::INT AS fold
FROM order_future WHERE ordertype IN (0, 1)"""
