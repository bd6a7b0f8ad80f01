"""Data quality reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from funnelcast.operators.frames import union_all
from funnelcast.operators.funnel import find_funnel_gaps
from funnelcast.operators.quality import profile_columns, check_referential_integrity
from funnelcast.queries.shared_sql import ACTIONS_CTE, TIMELINE_CTE
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, KNOWN_LABELS, TABLE_SCHEMAS
from funnelcast.sources.dead_letters import time_units
from funnelcast.sources.tables import INPUT_TABLES, read_table

ALLOWED_CODES = {"actiontype": DEFAULT_EVENT_SETTINGS.types, "ordertype": KNOWN_LABELS}

# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = (
    ("user_action", "userid", "user_profile"),
    ("order_history", "userid", "user_profile"),
    ("order_future", "userid", "user_profile"),
    ("user_comment", "userid", "user_profile"),
    ("user_comment", "orderid", "order_history"),
)


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct and invalid values in every column of the five input tables."""
    return union_all(
        profile_columns(read_table(spark, data_dir, table_name), ALLOWED_CODES).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in INPUT_TABLES
    )


COLUMN_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           count(*) FILTER ({f"v NOT IN {ALLOWED_CODES[column]}" if column in ALLOWED_CODES else "false"})
               AS invalid_count
    FROM (SELECT {"if(isnan(rating), NULL, rating)" if column == "rating" else column} AS v FROM {table})"""
    for table in INPUT_TABLES
    for column in TABLE_SCHEMAS[table].split()[::2]
)


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per foreign key, the orphan rows that joins would drop, childless parents and the maximum fan-out."""
    return union_all(
        check_referential_integrity(
            read_table(spark, data_dir, child), read_table(spark, data_dir, parent), key
        ).select(lit(f"{child}.{key}").alias("child_column"), "*")
        for child, key, parent in FOREIGN_KEYS
    )


KEY_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}.{key}' AS child_column, count(*) AS child_rows, count(*) - count(c.{key}) AS null_rows,
           count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
           count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys,
           (SELECT count(*) FROM {parent}) - count(DISTINCT p.{key}) AS childless_parents,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {child} GROUP BY {key})) AS max_children
    FROM {child} c LEFT JOIN {parent} p ON c.{key} = p.{key}"""
    for child, key, parent in FOREIGN_KEYS
)


def funnel_hole_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions logged without their prerequisite funnel step, per user and step."""
    return find_funnel_gaps(read_table(spark, data_dir, "user_action"))


FUNNEL_HOLE_REPORT_SQL = f"""WITH {ACTIONS_CTE}, {TIMELINE_CTE},
visits AS (SELECT *, sum((actiontype = 1)::INT) OVER (PARTITION BY userid ORDER BY seq) AS visit FROM timeline),
firsts AS (SELECT userid, visit, actiontype + 1 AS actiontype, min(seq) AS enabled_at FROM visits GROUP BY ALL),
steps AS (
    SELECT *, coalesce(enabled_at > seq, true) AS hole
    FROM visits LEFT JOIN firsts USING (userid, visit, actiontype) WHERE actiontype BETWEEN 6 AND 9)
SELECT userid, actiontype, count(*) AS actions, count(*) FILTER (hole) AS holes,
       min(actiontime) FILTER (hole) AS first_hole_time
FROM steps GROUP BY userid, actiontype"""


def time_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actions by inferred timestamp unit, including how many the date-based jobs must dead-letter."""
    return time_units(read_table(spark, data_dir, "user_action"))


TIME_UNIT_REPORT_SQL = """
SELECT coalesce(unit, if(actiontime IS NULL, 'missing', 'unknown')) AS apparent_unit, count(*) AS actions,
       count(DISTINCT userid) AS users,
       count(*) FILTER (abs(actiontime::HUGEINT) > (2147483648 - 100) * 86400) AS dead_letters,
       min(actiontime) AS least_time, max(actiontime) AS greatest_time
FROM user_action LEFT JOIN (
    VALUES ('seconds', 1), ('milliseconds', 1000), ('microseconds', 1000000), ('nanoseconds', 1000000000)
) units(unit, per_second) ON actiontime // per_second BETWEEN epoch(DATE '2000-01-01') AND epoch(DATE '2100-01-01')
GROUP BY 1"""
