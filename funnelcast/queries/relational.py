"""Lookup joins and rollups across related tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from funnelcast.operators.columns import find_duplicate_columns, without_duplicates
from funnelcast.operators.entity_graph import Entity, EntityGraph, Relationship
from funnelcast.operators.frames import named, create_small_dataframe
from funnelcast.operators.rollups import (
    join_parent_columns,
    aggregate_children,
    nan_to_null,
)
from funnelcast.plans import reviews
from funnelcast.queries.shared_sql import REVIEWS_CTE, mode_sql, review_mode_sql
from funnelcast.runtime import checkpoint, new_work_dir
from funnelcast.sources.sinks import write_parquet
from funnelcast.sources.tables import read_inputs, read_table

_RATING_STATISTIC_EXPRS = """
    sum(rating) AS sum_comment_rating, avg(rating) AS mean_comment_rating,
    CASE WHEN min(rating) = max(rating) THEN 0 ELSE sqrt(avg(deviation ** 2)) END AS std_comment_rating,
    min(rating) AS min_comment_rating, max(rating) AS max_comment_rating,
    avg(deviation ** 3) / nullif(std_comment_rating, 0) ** 3 AS skew_comment_rating"""


def parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each review to the attributes of the order it references."""
    inputs = read_inputs(spark, data_dir)
    return reviews.join_reviews_with_orders(inputs.comments, inputs.orders)


PARENT_LOOKUP_SQL = """
SELECT c.*, h.userid AS history_userid, h.ordertime AS history_ordertime, h.ordertype AS history_ordertype,
       h.city AS history_city, h.country AS history_country, h.continent AS history_continent
FROM user_comment c LEFT JOIN order_history h ON c.orderid = h.orderid"""


def numeric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics for every order."""
    inputs = read_inputs(spark, data_dir)
    return aggregate_children(
        inputs.orders.select("orderid"),
        "orderid",
        inputs.comments,
        "orderid",
        "comment",
        ["rating"],
    )


NUMERIC_ROLLUP_SQL = f"""WITH {REVIEWS_CTE},
centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY orderid) AS deviation FROM reviews)
SELECT h.orderid, count(r.userid) AS count_comment, {_RATING_STATISTIC_EXPRS}
FROM order_history h LEFT JOIN centred r ON r.orderid = h.orderid GROUP BY h.orderid"""


def categorical_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute modes and distinct counts over each profile user's orders, including those without a review."""
    inputs = read_inputs(spark, data_dir)
    categorical_columns = ("ordertime", "ordertype", *reviews.DESTINATION_FIELDS)
    users_df = inputs.profiles.select("userid")
    return aggregate_children(
        users_df,
        "userid",
        inputs.orders,
        "userid",
        "history",
        categorical=categorical_columns,
    ).drop("mode_history_ordertime")


CATEGORICAL_ROLLUP_SQL = """
SELECT p.userid, count(h.orderid) AS count_history, count(DISTINCT h.ordertime) AS distinct_history_ordertime, {}
FROM user_profile p LEFT JOIN order_history h ON h.userid = p.userid GROUP BY p.userid""".format(
    ", ".join(
        f"{mode_sql(f'o.{column}', 'order_history o WHERE o.userid = p.userid')} AS mode_history_{column}, "
        f"count(DISTINCT h.{column}) AS distinct_history_{column}"
        for column in ("ordertype", "city", "country", "continent")
    )
)


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each profile user has a review, and whether any order they reviewed is in the order history."""
    inputs = read_inputs(spark, data_dir)
    return reviews.build_user_presence_flags(
        inputs.profiles, inputs.comments, inputs.orders
    )


PRESENCE_FLAGS_SQL = f"""WITH {REVIEWS_CTE}
SELECT userid, (count(orderid) > 0)::INT AS has_comment, (count(history_userid) > 0)::INT AS has_order_history
FROM user_profile LEFT JOIN reviews USING (userid) GROUP BY userid"""


def relational_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all lookup and rollup features from each profile user's reviews and the orders they reference."""
    inputs = read_inputs(spark, data_dir)
    return reviews.build_review_rollups(inputs.profiles, inputs.comments, inputs.orders)


_REVIEW_MODE_EXPRS = ", ".join(
    f"{review_mode_sql(column)} AS mode_comment_{column}, count(DISTINCT c.{column}) AS distinct_comment_{column}"
    for column in (
        "orderid tags commentskeywords history_userid history_ordertype history_city history_country history_continent"
    ).split()
)
RELATIONAL_FEATURES_SQL = f"""WITH {REVIEWS_CTE},
centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY userid) AS deviation FROM reviews)
SELECT p.*, count(c.userid) AS count_comment, {_RATING_STATISTIC_EXPRS}, {_REVIEW_MODE_EXPRS}
FROM user_profile p LEFT JOIN centred c ON c.userid = p.userid GROUP BY p.userid, gender, province, age"""

COUNTED_COLUMNS = (
    "orderid",
    "rating",
    "history_userid",
    "history_ordertime",
    "history_ordertype",
)
COUNTED_COLUMNS += reviews.DESTINATION_COLUMNS


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write twenty review aggregates, dropping columns that duplicate an earlier one, and return a per-column report."""
    inputs = read_inputs(spark, data_dir)
    count_aggs = {"count_comment": count("*")}
    for column in COUNTED_COLUMNS:
        count_aggs |= {
            f"count_{column}": count(column),
            f"distinct_{column}": count_distinct(column),
        }
    rating_aggs = {
        f"{statistic}_rating": expr(f"{statistic}(rating)")
        for statistic in ("sum", "min", "max")
    }
    reviews_df = nan_to_null(
        reviews.join_reviews_with_orders(inputs.comments, inputs.orders)
    )
    per_user_df = reviews_df.groupBy("userid").agg(*named(count_aggs | rating_aggs))
    features_df = checkpoint(
        inputs.profiles.select("userid")
        .join(per_user_df, "userid", "left")
        .fillna(0, list(count_aggs))
    )

    duplicates = find_duplicate_columns(features_df)
    write_parquet(
        without_duplicates(features_df, duplicates),
        new_work_dir(spark, "distinct_columns"),
    )
    report_rows = [
        (name, position, name not in duplicates, duplicates.get(name))
        for position, name in enumerate(count_aggs | rating_aggs, 1)
    ]
    return create_small_dataframe(
        spark,
        report_rows,
        "column_name string, column_number int, kept boolean, duplicate_of string",
    )


_CANDIDATE_COLUMNS = [
    ("count_comment", "count(r.userid)"),
    *(
        pair
        for name in COUNTED_COLUMNS
        for pair in (
            (f"count_{name}", f"count({name})"),
            (f"distinct_{name}", f"count(DISTINCT {name})"),
        )
    ),
    *(
        (f"{statistic}_rating", f"{statistic}(rating)")
        for statistic in ("sum", "min", "max")
    ),
]
DROP_DUPLICATE_COLUMNS_SQL = f"""WITH {REVIEWS_CTE},
cells AS (
    SELECT p.userid, unnest({[name for name, _ in _CANDIDATE_COLUMNS]}) AS column_name,
           unnest(range(1, 21))::INT AS column_number,
           unnest([{", ".join(sql for _, sql in _CANDIDATE_COLUMNS)}]::DOUBLE[]) AS cell
    FROM user_profile p LEFT JOIN reviews r ON r.userid = p.userid GROUP BY ROLLUP (p.userid)),
whole AS (
    SELECT column_name, column_number, list(cell ORDER BY userid) FILTER (userid IS NOT NULL) AS content
    FROM cells GROUP BY ALL)
SELECT column_name, column_number, earliest = column_name AS kept, nullif(earliest, column_name) AS duplicate_of
FROM (SELECT *, first(column_name) OVER (PARTITION BY content ORDER BY column_number) AS earliest FROM whole)"""


def two_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items per order, then aggregate those results per customer."""
    customers_df = read_table(spark, data_dir, "customer").select("c_custkey")
    orders_df = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    line_items_df = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey",
        "l_partkey AS part",
        "l_extendedprice AS price",
        "l_quantity AS quantity",
        "l_returnflag AS flag",
    )
    per_order_df = aggregate_children(
        orders_df,
        "o_orderkey",
        line_items_df,
        "l_orderkey",
        "lines",
        ["price", "quantity"],
        ["flag"],
    )
    measures = ["count_lines", "sum_lines_price", "max_lines_quantity"]
    per_customer_df = aggregate_children(
        customers_df,
        "c_custkey",
        per_order_df,
        "o_custkey",
        "orders",
        measures,
        ["mode_lines_flag"],
    )
    customer_lines_df = join_parent_columns(
        line_items_df, "l_orderkey", orders_df, "o_orderkey", "order"
    )
    return aggregate_children(
        per_customer_df,
        "c_custkey",
        customer_lines_df,
        "order_o_custkey",
        "lines",
        categorical=["part"],
    ).selectExpr(
        "c_custkey",
        "count_orders",
        "coalesce(sum_orders_count_lines, 0) AS count_lines",
        "max_orders_count_lines AS max_count_lines",
        "mean_orders_sum_lines_price AS mean_sum_price",
        "sum_orders_max_lines_quantity AS sum_max_quantity",
        "mode_orders_mode_lines_flag AS mode_mode_flag",
        "distinct_lines_part AS distinct_parts",
    )


TWO_LEVEL_ROLLUP_SQL = f"""
WITH per_order AS (
    SELECT o_orderkey, o_custkey, count(l.l_orderkey) AS lines,
           sum(l_extendedprice) FILTER (NOT isnan(l_extendedprice)) AS price,
           max(l_quantity) FILTER (NOT isnan(l_quantity)) AS quantity,
           {mode_sql("x.l_returnflag", "lineitem x WHERE x.l_orderkey = o_orderkey")} AS flag
    FROM orders LEFT JOIN lineitem l ON l.l_orderkey = o_orderkey GROUP BY o_orderkey, o_custkey)
SELECT c_custkey, count(o_orderkey) AS count_orders, coalesce(sum(lines), 0)::BIGINT AS count_lines,
       max(lines) AS max_count_lines, avg(price) AS mean_sum_price, sum(quantity) AS sum_max_quantity,
       {mode_sql("x.flag", "per_order x WHERE x.o_custkey = c_custkey")} AS mode_mode_flag,
       (SELECT count(DISTINCT l_partkey) FROM orders o JOIN lineitem ON l_orderkey = o.o_orderkey
        WHERE o.o_custkey = c_custkey) AS distinct_parts
FROM customer LEFT JOIN per_order ON o_custkey = c_custkey GROUP BY c_custkey"""


def entity_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write all profile features up to depth two from the app's four related tables."""
    inputs = read_inputs(spark, data_dir)
    graph = EntityGraph(
        [
            Entity("profile", inputs.profiles, key="userid"),
            Entity(
                "action",
                inputs.actions,
                categorical=("actiontype",),
                times=("actiontime",),
            ),
            Entity(
                "history",
                inputs.orders,
                key="orderid",
                categorical=("ordertype",),
                times=("ordertime",),
            ),
            Entity("comment", inputs.comments),
        ],
        [
            Relationship("profile", "action", "userid"),
            Relationship("profile", "history", "userid"),
            Relationship("profile", "comment", "userid"),
            Relationship("history", "comment", "orderid"),
        ],
    )
    return write_parquet(
        graph.features("profile", depth=2), new_work_dir(spark, "graph_features")
    )
