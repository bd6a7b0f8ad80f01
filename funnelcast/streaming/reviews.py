"""Review rollups maintained incrementally from a stream of reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from funnelcast.operators.rollups import nan_to_null
from funnelcast.plans.reviews import join_reviews_with_orders
from funnelcast.runtime import checkpoint
from funnelcast.sources.commits import KeyedTable
from funnelcast.streaming.jobs import StreamJob, foreach_batch_writer

# Aggregates that are additive across batches, stored per user and city so the mode of the city can be computed.
REVIEW_AGGREGATES = {
    "comments": "count(*)",
    "with_order": "count(orderid)",
    "matched": "count(history_userid)",
    "rated": "count(rating)",
    "rating_sum": "sum(rating)",
}
AGGREGATE_KEYS = ["userid", "has_city", "city"]
AGGREGATE_SCHEMA = (
    "userid bigint, has_city boolean, city string, "
    "comments bigint, with_order bigint, matched bigint, rated bigint, rating_sum double"
)
RESULT_SCHEMA = (
    "userid bigint, count_comment bigint, mean_comment_rating double, mode_comment_history_city string, "
    "has_comment int, has_order_history int"
)


def maintain_review_totals(
    comments: DataFrame, job_dir: str, orders: DataFrame
) -> StreamJob:
    """Maintain each user's review count, mean rating, most frequently reviewed city and presence flags."""
    spark = comments.sparkSession
    aggregate_table = KeyedTable(
        spark, f"{job_dir}/tallies", AGGREGATE_KEYS, AGGREGATE_SCHEMA
    )
    result_table = KeyedTable(spark, f"{job_dir}/table", ["userid"], RESULT_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_totals = checkpoint(
            nan_to_null(join_reviews_with_orders(batch_df, orders))
            .selectExpr(
                "*",
                "history_city IS NOT NULL AS has_city",
                "coalesce(history_city, '') AS city",
            )
            .groupBy(*AGGREGATE_KEYS)
            .agg(*(expr(sql).alias(name) for name, sql in REVIEW_AGGREGATES.items()))
        )
        running_totals = aggregate_table.lookup(
            batch_totals.select("userid").distinct()
        )
        if not aggregate_table.has(tag):
            combined = running_totals.withColumn("changed", lit(False)).unionByName(
                batch_totals.withColumn("changed", lit(True))
            )
            sums = (F.sum(name).alias(name) for name in REVIEW_AGGREGATES)
            running_totals = checkpoint(
                combined.groupBy(*AGGREGATE_KEYS).agg(
                    *sums, F.max("changed").alias("changed")
                )
            )
            aggregate_table.upsert(
                running_totals.filter("changed").drop("changed"), tag
            )
        rollups = running_totals.groupBy("userid").agg(
            expr("sum(comments) AS count_comment"),
            expr("try_divide(sum(rating_sum), sum(rated)) AS mean_comment_rating"),
            expr(
                "(min(struct(-comments, city)) FILTER (WHERE has_city)).city AS mode_comment_history_city"
            ),
            expr("int(sum(with_order) > 0) AS has_comment"),
            expr("int(sum(matched) > 0) AS has_order_history"),
        )
        result_table.upsert(rollups, tag)

    writer = foreach_batch_writer(
        comments.select("userid", "orderid", "rating"),
        job_dir,
        result_table,
        process_batch,
    )
    return StreamJob(spark, writer, result_table.read)
