"""Readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelcast.operators.frames import mark_unlabelled
from funnelcast.schema import KNOWN_LABELS, LABEL_COLUMN, TABLE_SCHEMAS

INPUT_TABLES = (
    "user_profile",
    "user_action",
    "order_history",
    "user_comment",
    "order_future",
)
UNIQUE_KEYS = {"profiles": "userid", "orders": "orderid", "labels": "userid"}


class Inputs(NamedTuple):
    """The five tables that features are built from. Users to score have the label -1."""

    profiles: DataFrame
    actions: DataFrame
    orders: DataFrame
    comments: DataFrame
    labels: DataFrame

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Inputs":
        """Build the inputs from a mapping of table name to DataFrame."""
        return cls(*(tables[name] for name in INPUT_TABLES))

    def checked(self) -> "Inputs":
        """Validate key uniqueness and return ``self``. Duplicate keys would cause join fan-out."""
        for name, key in UNIQUE_KEYS.items():
            if (
                duplicate := getattr(self, name)
                .groupBy(key)
                .count()
                .filter("count > 1")
                .first()
            ):
                raise ValueError(
                    f"{key} {duplicate[key]} occurs {duplicate['count']} times in the {name}"
                )
        return self


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of users with a profile, which define the rows of a feature table."""
    return read_table(spark, data_dir, "user_profile").select("userid")


def read_modelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and scoring users that have a profile, with their labels. Users to score have the label -1."""
    label = col(LABEL_COLUMN)
    labels_df = read_table(spark, data_dir, "order_future").filter(
        label.isNull() | label.isin(*KNOWN_LABELS)
    )
    return read_users(spark, data_dir).join(mark_unlabelled(labels_df), "userid")


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the five input tables from a Parquet directory. A null label marks a user to be scored."""
    inputs = Inputs.of(
        {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}
    )
    return inputs._replace(labels=mark_unlabelled(inputs.labels))
