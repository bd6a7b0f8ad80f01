"""Parsing of multiline CSV records that keeps files splittable.

Spark's ``multiLine`` reader processes each file in a single task and treats everything after an unclosed quote as
one field. This module reads lines in parallel and uses window functions to find those inside quoted fields.
Nearly every line containing a quote is unambiguous: it determines whether the next line starts inside a quoted
field, regardless of the preceding state. The few lines that could either open or close a field toggle that state.
A stray quote is therefore detected at the next unambiguous line and does not corrupt subsequent records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    when,
)

from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import checkpoint, checkpoint_to_parquet
from funnelcast.sources.csv_lines import FIELD

FILE_KEY_COLUMNS = ("filename", "part")

RECORD_BYTES_SETTING = "spark.funnelcast.recordBytes"
DEFAULT_RECORD_BYTES = 256 * 2**20

AFTER_BARE_CR_PATTERN = r"(?<=\r)(?!\n)"
LINE_END_PATTERN = r"(?:\r\n|\r|\n)\z"

# Patterns for the first, last and inner lines of a correctly quoted multiline record.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIRST_LINE_PATTERN = rf'\A(?:{FIELD},)*+"{QUOTED_TEXT_PATTERN}\z'
LAST_LINE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD})*+[\r\n]*+\z'
INNER_LINE_PATTERN = (
    rf'\A{QUOTED_TEXT_PATTERN}(?:",(?:{FIELD},)*+"{QUOTED_TEXT_PATTERN})?\z'
)


def has_unbalanced_quotes() -> Column:
    """Return whether ``line`` has an odd number of quotes, meaning it may start or end a multiline record."""
    return (octet_length("line") - octet_length(replace("line", lit('"')))) % 2 == 1


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge LF-delimited lines (``filename``, ``line``, ``position``) into one row per record, with the same columns.

    LF, CRLF and CR are preserved inside quotes and terminate a record outside them. Lines are merged only if they
    form a correctly quoted record within ``spark.funnelcast.recordBytes``, which bounds what a task must buffer.
    Otherwise they remain separate rows, and the one with the unclosed quote is later rejected as malformed.
    """
    max_bytes = int(
        lines.sparkSession.conf.get(RECORD_BYTES_SETTING, str(DEFAULT_RECORD_BYTES))
    )
    lines = _with_span_ids(lines)
    span_keys = [*FILE_KEY_COLUMNS, "span"]
    is_record = (bool_or("ends_span") & (F.sum("bytes") <= max_bytes)).alias(
        "is_record"
    )
    invalid_spans = checkpoint(
        lines.filter("span IS NOT NULL")
        .groupBy(span_keys)
        .agg(is_record)
        .filter("NOT is_record")
    )
    lines = size_aware_join(lines, invalid_spans, span_keys)
    in_valid_span = isnotnull("span") & isnull("is_record")
    text = array_join(sort_array(collect_list(struct("position", "line"))).line, "")
    merged = (
        lines.filter(in_valid_span)
        .groupBy(span_keys)
        .agg(text.alias("line"), F.min("position").alias("position"))
    )
    records = lines.filter(~in_valid_span).select(*merged.columns).unionByName(merged)
    return records.select(
        "filename",
        regexp_replace("line", LINE_END_PATTERN, "").alias("line"),
        "position",
    )


def _with_span_ids(lines: DataFrame) -> DataFrame:
    """Add a ``span`` ID shared by a line that opens a quoted field and its continuation lines; null for other lines."""
    block_window = Window.partitionBy(*FILE_KEY_COLUMNS, "block").orderBy(
        "position.row"
    )
    # Input splits can differ between reads, so materialize the lines to keep all passes consistent.
    lines = checkpoint_to_parquet(
        _with_preceding_state(_classify_lines(lines), block_window), "lines"
    )
    totals = lines.groupBy(*FILE_KEY_COLUMNS, "block").agg(
        F.sum("marks").alias("marks"),
        F.sum("flips").alias("flips"),
        expr(
            "max_by(settled, position.row) FILTER (WHERE settled IS NOT NULL) AS settled"
        ),
    )
    blocks = _with_preceding_state(
        totals, Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("block")
    ).selectExpr(
        *FILE_KEY_COLUMNS,
        "block",
        "earlier_marks AS first_mark",
        "coalesce(earlier_settled, 0) + earlier_flips AS first_state",
    )
    in_quotes = expr(
        "pmod(coalesce(earlier_settled, first_state) + earlier_flips, 2) = 1"
    )
    boundary_id = col("first_mark") + col("earlier_marks")
    span_id = when(in_quotes & expr("closes OR marks = 0"), boundary_id).when(
        col("opens"), boundary_id + 1
    )
    joined = size_aware_join(lines, checkpoint(blocks), [*FILE_KEY_COLUMNS, "block"])
    return joined.withColumns({"span": span_id, "ends_span": in_quotes & col("closes")})


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Classify lines by quote state, keeping their terminators. ``marks`` flags boundaries, which cannot be inner lines
    of a record. Each either toggles the state (``flips``) or sets it (``settled``: 1 inside quotes, 0 outside).
    """
    line = col("line")
    terminated_line = explode(split(concat(line, lit("\n")), AFTER_BARE_CR_PATTERN))
    position = col("position").withField("row", monotonically_increasing_id())
    is_boundary = col("marks") == 1
    return (
        lines.withColumn("line", terminated_line)
        .withColumns(
            {
                "position": position,
                "marks": (line.contains('"') & ~line.rlike(INNER_LINE_PATTERN)).cast(
                    "int"
                ),
            }
        )
        .withColumns(
            {
                "opens": is_boundary & line.rlike(FIRST_LINE_PATTERN),
                "closes": is_boundary & line.rlike(LAST_LINE_PATTERN),
            }
        )
        .selectExpr(
            "*",
            "position.part",
            "position.block",
            "octet_length(line) AS bytes",
            "int(opens AND closes) AS flips",
            "CASE WHEN marks = 1 AND NOT (opens AND closes) THEN int(opens) END AS settled",
        )
    )


def _with_preceding_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative state of the preceding lines or blocks, subtracting their flips from ``settled``."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        f"earlier_{name}": coalesce(F.sum(name).over(preceding), lit(0))
        for name in ("marks", "flips")
    }
    df = df.withColumns(sums).withColumn(
        "settled", col("settled") - col("earlier_flips")
    )
    return df.withColumn(
        "earlier_settled", last("settled", ignorenulls=True).over(preceding)
    )
