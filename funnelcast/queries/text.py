"""Tokenization, word embedding and clustering queries for review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from funnelcast.functions.text import review_text, tokens
from funnelcast.functions.vectors import is_finite_vector
from funnelcast.models.clustering import fit_clusters
from funnelcast.models.embeddings import fit_word_vectors
from funnelcast.plans import profile_table
from funnelcast.plans.reviews import build_user_tokens
from funnelcast.queries.shared_sql import WORD_PATTERN
from funnelcast.runtime import checkpoint, new_work_dir
from funnelcast.sources.sinks import write_parquet
from funnelcast.sources.tables import read_table, read_users

EMBEDDING_SIZE = 64


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each review's tags and keywords and tokenize the result, supporting any Unicode script."""
    return (
        read_table(spark, data_dir, "user_comment")
        .select(
            "userid",
            "orderid",
            review_text("tags", "commentskeywords").alias("review_text"),
        )
        .withColumn("tokens", tokens("review_text"))
        .withColumn("token_count", size("tokens"))
    )


TOKENIZE_TEXT_SQL = f"""
SELECT userid, orderid, concat_ws(' ', tags, commentskeywords) AS review_text,
       regexp_extract_all(review_text, {WORD_PATTERN}) AS tokens, len(tokens)::INT AS token_count
FROM user_comment"""


def load_profile_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each profile user's most frequent tags and keywords."""
    return build_user_tokens(
        read_users(spark, data_dir), read_table(spark, data_dir, "user_comment")
    )


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 50-dimensional embedding for every word in the profile users' review text."""
    return fit_word_vectors(checkpoint(load_profile_tokens(spark, data_dir)))


def text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign profile users to two clusters by the mean word vector of their review text."""
    return profile_table.text_clusters(load_profile_tokens(spark, data_dir))


def vector_two_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the valid rows of ``embeddings`` to two clusters, and write the cost of each of the five initializations."""
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", col("embedding").cast("array<double>").alias("vector"))
        .filter(is_finite_vector("vector", EMBEDDING_SIZE))
    )
    cluster_model = fit_clusters(vectors_df)
    write_parquet(cluster_model.report(spark), new_work_dir(spark, "start_costs"))
    return cluster_model.assign(vectors_df).drop("vector")
