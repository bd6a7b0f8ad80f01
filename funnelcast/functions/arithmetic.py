"""Statistics and arithmetic expressions that return the same results with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, rint, when

STATISTICS = {
    "mean": "avg",
    "std": "stddev_samp",
    "max": "max",
    "min": "min",
    "median": "median",
}


def summary_stats_sql(prefix: str, duration: str) -> dict[str, str]:
    """Return SQL for a duration's mean, sample standard deviation, max, min and exact median; 0 where undefined.

    Spark's median keeps a count per distinct value and merges those counts across tasks. A user's
    durations are whole seconds that sum to at most the time span of the log, so a year of data has
    fewer than 8,000 distinct values per user, regardless of row count.
    """
    return {
        f"{prefix}_{name}": f"coalesce({function}({duration}), 0)"
        for name, function in STATISTICS.items()
    }


def safe_subtract_sql(left: str, right: str, default: int = 0) -> str:
    """Return SQL for a subtraction that falls back to ``default`` on a null operand or overflow."""
    return f"coalesce(try_subtract({left}, {right}), {default})"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 for 0/0 and signed infinity for any other division by zero."""
    quotient = f"coalesce(try_divide({numerator}, {denominator}), signum({numerator}) * double('infinity'))"
    return f"IF({numerator} = 0, 0D, {quotient})"


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double, falling back to Spark's slow string-based ``round`` only near ties or for very large values."""
    scaled = value * 10.0**decimals
    can_use_fast_path = (F.abs(scaled) < 1e13) & (F.abs(scaled - rint(scaled)) < 0.49)
    return (
        when(value == rint(value), value)
        .when(can_use_fast_path, rint(scaled) / 10.0**decimals)
        .otherwise(F.round(value, decimals))
    )


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + exp(-margin))
