"""Queries that ingest the raw CSV export, stored as one row per line in the ``csv_line`` landing table."""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.operators.frames import union_all
from funnelcast.plans.loading import load_export, scan_table
from funnelcast.runtime import new_work_dir
from funnelcast.sources.csv_export import unpack_lines
from funnelcast.sources.csv_lines import LAYOUTS, parse_lines, rejected_lines
from funnelcast.sources.sinks import write_parquet
from funnelcast.sources.tables import read_table

# Parse each line into unquoted values and a rejection reason, if any. Type codes: L long, I int, D decimal, T text.
PARSED_LINES_CTE = """
layouts(filename, kinds) AS (VALUES
    ('userProfile_train.csv', 'LTTT'), ('userProfile_test.csv', 'LTTT'),
    ('action_train.csv', 'LIL'), ('action_test.csv', 'LIL'),
    ('orderHistory_train.csv', 'LLLITTT'), ('orderHistory_test.csv', 'LLLITTT'),
    ('userComment_train.csv', 'LLDTT'), ('userComment_test.csv', 'LLDTT'),
    ('orderFuture_train.csv', 'LI'), ('orderFuture_test.csv', 'L')),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [nullif(if(starts_with(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f), '') FOR f IN raw] AS v,
           line = '' OR starts_with(line, 'userid') AS skipped,
           if(ends_with(filename, '_test.csv'), 'test', 'train') AS dataset
    FROM csv_line JOIN layouts USING (filename)),
parsed AS (
    SELECT *, CASE
        WHEN skipped THEN NULL
        WHEN array_to_string(raw, ',') <> line THEN 'quoting'
        WHEN len(v) <> length(kinds) THEN 'field_count'
        WHEN v[1] IS NULL THEN 'no_userid'
        WHEN list_bool_or([NOT CASE kinds[i]
            WHEN 'L' THEN regexp_full_match(v[i], ' *-?[0-9]+ *') AND try_cast(v[i] AS BIGINT) IS NOT NULL
            WHEN 'I' THEN regexp_full_match(v[i], ' *-?[0-9]+ *') AND try_cast(v[i] AS INT) IS NOT NULL
            WHEN 'D' THEN regexp_full_match(v[i], ' *-?[0-9]+([.][0-9]+)? *')
            ELSE true END FOR i IN range(1, len(v) + 1) IF v[i] IS NOT NULL]) THEN 'number'
        END AS reason
    FROM split),
good AS MATERIALIZED (SELECT * FROM parsed WHERE NOT skipped AND reason IS NULL)"""


def _scan(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    work_dir = new_work_dir(spark, table_name)
    export = unpack_lines(
        read_table(spark, data_dir, "csv_line"), f"{work_dir}/export", [table_name]
    )
    return scan_table(export, table_name, f"{work_dir}/quarantine")


def profile_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile train and test files into one typed table."""
    return _scan(spark, data_dir, "user_profile")


PROFILE_CSV_SCAN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT dataset, try_cast(v[1] AS BIGINT) AS userid, v[2] AS gender, v[3] AS province, v[4] AS age
FROM good WHERE starts_with(filename, 'userProfile')"""


def action_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action log train and test files into one typed table."""
    return _scan(spark, data_dir, "user_action")


ACTION_CSV_SCAN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT dataset, try_cast(v[1] AS BIGINT) AS userid, try_cast(v[2] AS INT) AS actiontype,
       try_cast(v[3] AS BIGINT) AS actiontime
FROM good WHERE starts_with(filename, 'action')"""


def order_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order history files into one typed table. IDs may have a leading space."""
    return _scan(spark, data_dir, "order_history")


ORDER_CSV_SCAN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT dataset, try_cast(v[1] AS BIGINT) AS userid, try_cast(v[2] AS BIGINT) AS orderid,
       try_cast(v[3] AS BIGINT) AS ordertime, try_cast(v[4] AS INT) AS ordertype,
       v[5] AS city, v[6] AS country, v[7] AS continent
FROM good WHERE starts_with(filename, 'orderHistory')"""


def comment_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review files into one typed table, rejecting lines whose keyword list cannot be parsed intact."""
    return _scan(spark, data_dir, "user_comment")


COMMENT_CSV_SCAN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT dataset, try_cast(v[1] AS BIGINT) AS userid, try_cast(v[2] AS BIGINT) AS orderid,
       try_cast(v[3] AS DOUBLE) AS rating, v[4] AS tags, v[5] AS commentskeywords
FROM good WHERE starts_with(filename, 'userComment')"""


def label_csv_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled users with the users to score, who are assigned the label -1."""
    return _scan(spark, data_dir, "order_future")


LABEL_CSV_UNION_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT dataset, try_cast(v[1] AS BIGINT) AS userid, if(dataset = 'test', -1, try_cast(v[2] AS INT)) AS ordertype
FROM good WHERE starts_with(filename, 'orderFuture')"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines with their rejection reason so they can be fixed upstream."""
    lines_df = read_table(spark, data_dir, "csv_line")
    rejected_df = union_all(
        rejected_lines(parse_lines(lines_df, layout)) for layout in LAYOUTS.values()
    )
    return write_parquet(rejected_df, new_work_dir(spark, "quarantine"))


CSV_QUARANTINE_SQL = f"WITH {PARSED_LINES_CTE} SELECT lineid, filename, line, reason FROM parsed WHERE reason IS NOT NULL"


def load_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ten files into five typed tables and a quarantine table, and return per-file line counts."""
    work_dir = new_work_dir(spark, "load")
    return load_export(
        unpack_lines(read_table(spark, data_dir, "csv_line"), f"{work_dir}/export"),
        f"{work_dir}/tables",
    )


LOAD_INPUT_FILES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT filename, count(*) AS line_count, count(*) FILTER (j.skipped) AS skipped,
       count(*) FILTER (NOT j.skipped AND reason IS NULL) AS loaded, count(reason) AS rejected,
       count(DISTINCT try_cast(v[1] AS BIGINT)) FILTER (NOT j.skipped AND reason IS NULL) AS users
FROM parsed j GROUP BY filename"""
