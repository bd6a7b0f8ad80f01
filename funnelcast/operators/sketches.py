"""Approximate aggregations using mergeable sketches, whose memory use does not grow with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from funnelcast.functions.calendar import epoch_day, format_month, epoch_month
from funnelcast.operators.frames import unpivot_features, filter_labelled, named, quoted
from funnelcast.operators.timeline import (
    drop_incomplete_actions,
    filter_by_types,
    build_timeline,
)
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, EventSettings

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# 2^14 HyperLogLog buckets give a relative standard error of about 0.8%.
HLL_BITS = 14


def estimate_timing_medians(
    actions: DataFrame, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> DataFrame:
    """Compute the count and approximate median of dwell and gap durations per user and timed step."""
    duration_cols = ("dwell", "gap")
    agg_exprs = {f"{name}_count": count(name) for name in duration_cols}
    for name in duration_cols:
        agg_exprs[f"{name}_median"] = (
            f"coalesce(percentile_approx(double({name}), 0.5, {PERCENTILE_ACCURACY}), 0)"
        )
    return build_timeline(
        actions,
        lambda df: filter_by_types(df, settings.timed_steps)
        .groupBy("userid", "actiontype")
        .agg(*named(agg_exprs)),
    )


def estimate_users_per_type(actions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count actions and approximate distinct users per action type and ``period`` (a month or ``all``).

    The log is scanned once to build monthly HyperLogLog sketches, which are merged to produce ``all``.
    """
    return (
        drop_incomplete_actions(actions)
        .groupBy(
            "actiontype", epoch_month(epoch_day("actiontime", zone)).alias("month")
        )
        .agg(
            count("*").alias("actions"),
            hll_sketch_agg("userid", HLL_BITS).alias("sketch"),
        )
        .withColumn("period", explode(array(format_month(col("month")), lit("all"))))
        .groupBy("actiontype", "period")
        .agg(
            F.sum("actions").alias("actions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def estimate_percentiles(features_df: DataFrame) -> DataFrame:
    """Estimate the 1st to 99th percentiles of each column. Results are observed values, never interpolated."""
    percentiles = percentile_approx(
        "value", [percent / 100 for percent in range(1, 100)], PERCENTILE_ACCURACY
    )
    return (
        unpivot_features(features_df, [], "value", "double")
        .groupBy("feature")
        .agg(percentiles.alias("cuts"))
        .select("feature", posexplode("cuts").alias("position", "cut_value"))
        .selectExpr("feature", "position + 1 AS percent_point", "cut_value")
    )


def approx_roc_auc(
    scores_df: DataFrame,
    label_col: str = "label",
    score_col: str = "score",
    num_quantiles: int = 1000,
) -> DataFrame:
    """Return one row with exact label counts and an ROC AUC estimated in one pass, without sorting the scores.

    Each class's scores are summarised by ``num_quantiles`` evenly spaced quantiles, and the AUC is computed
    from the two summaries. The absolute error is at most ``1 / num_quantiles + 2 / PERCENTILE_ACCURACY``.
    """
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    quantiles_df = (
        filter_labelled(scores_df, label_col)
        .groupBy(col(label_col).alias("label"))
        .agg(
            count("*").alias("users"),
            expr(
                f"percentile_approx({quoted(score_col)}, array({probabilities_sql}), {PERCENTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "coalesce(sum(users) FILTER (WHERE label = 1), 0) AS positives",
            "coalesce(sum(users) FILTER (WHERE label = 0), 0) AS negatives",
            "max(quantiles) FILTER (WHERE label = 1) AS high",
            "max(quantiles) FILTER (WHERE label = 0) AS low",
        )
    )
    negatives_below_sql = "(size(filter(low, other -> other < cut)) + size(filter(low, other -> other <= cut))) / 2"
    return quantiles_df.selectExpr(
        "positives",
        "negatives",
        f"aggregate(high, 0D, (wins, cut) -> wins + {negatives_below_sql}) / {num_quantiles * num_quantiles} AS auc",
    ).withColumn("auc", when(col("negatives") > 0, col("auc")))
