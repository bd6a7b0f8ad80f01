"""User features derived from reviews and the orders they reference.

Order history is joined to users only through their reviews: unreviewed orders are ignored, and
a reviewed order is attributed to the review's author regardless of who placed it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from funnelcast.functions.text import review_text, tokens
from funnelcast.operators.encoding import MISSING_VALUE
from funnelcast.operators.rollups import (
    join_parent_columns,
    compute_modes,
    aggregate_children,
)

PROFILE_FIELDS = ("gender", "province", "age")
DESTINATION_FIELDS = ("city", "country", "continent")
CATEGORICAL_FIELDS = PROFILE_FIELDS + DESTINATION_FIELDS

TEXT_COLUMNS = ("tags", "commentskeywords")
DESTINATION_COLUMNS = tuple(f"history_{field}" for field in DESTINATION_FIELDS)
PRESENCE_COLUMNS = {"has_comment": "orderid", "has_order_history": "history_userid"}


def commonest(column: str) -> str:
    """Return the name of the rollup column that holds the mode of a review column."""
    return f"mode_comment_{column}"


def join_reviews_with_orders(comments: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join each review to its order's attributes, prefixed with ``history_`` and null if unmatched."""
    return join_parent_columns(comments, "orderid", orders, "orderid", "history")


def build_review_rollups(
    profiles: DataFrame, comments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return every profile with its rating statistics and the modes of its review and order columns."""
    categorical_columns = (
        "orderid",
        *TEXT_COLUMNS,
        "history_userid",
        "history_ordertype",
        *DESTINATION_COLUMNS,
    )
    reviews_df = join_reviews_with_orders(comments, orders)
    return aggregate_children(
        profiles,
        "userid",
        reviews_df,
        "userid",
        "comment",
        numeric=["rating"],
        categorical=categorical_columns,
    )


def presence_flag_columns() -> dict[str, Column]:
    """Return 0/1 flags over the rollups: whether a review references an order, and whether one is in the history."""
    return {
        flag: col(commonest(column)).isNotNull().cast("int")
        for flag, column in PRESENCE_COLUMNS.items()
    }


def words() -> Column:
    """Return an expression over the rollups that tokenises the user's most frequent tags and keywords."""
    return tokens(review_text(*map(commonest, TEXT_COLUMNS)))


def with_categorical_fields(rollups: DataFrame) -> DataFrame:
    """Rename the destination mode columns to match ``CATEGORICAL_FIELDS``, and fill nulls in all six fields."""
    rename_map = {
        commonest(column): field
        for column, field in zip(DESTINATION_COLUMNS, DESTINATION_FIELDS)
    }
    return rollups.withColumnsRenamed(rename_map).fillna(
        MISSING_VALUE, subset=list(CATEGORICAL_FIELDS)
    )


def build_user_presence_flags(
    profiles: DataFrame, comments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the two presence flags for every user with a profile, skipping the other rollups."""
    modes_df = compute_modes(
        join_reviews_with_orders(comments, orders),
        "userid",
        list(PRESENCE_COLUMNS.values()),
        "comment",
    )
    flags_df = (
        profiles.select("userid")
        .join(modes_df, "userid", "left")
        .withColumns(presence_flag_columns())
    )
    return flags_df.select("userid", *PRESENCE_COLUMNS)


def build_user_tokens(profiles: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the review text ``tokens`` for every user with a profile, skipping the other rollups."""
    modes_df = compute_modes(comments, "userid", TEXT_COLUMNS, "comment")
    return profiles.join(modes_df, "userid", "left").select(
        "userid", words().alias("tokens")
    )


def build_user_fields(
    users: DataFrame, profiles: DataFrame, comments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add the six ``CATEGORICAL_FIELDS`` to ``users``; all are ``MISSING_VALUE`` for users without a profile."""
    modes_df = compute_modes(
        join_reviews_with_orders(comments, orders),
        "userid",
        DESTINATION_COLUMNS,
        "comment",
    )
    enriched_df = users.join(
        profiles.join(modes_df, "userid", "left"), "userid", "left"
    )
    return with_categorical_fields(enriched_df).select(
        *users.columns, *CATEGORICAL_FIELDS
    )
