"""Output writers. Each writes from all tasks in parallel and returns the data read back from storage."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from funnelcast.sources import files

# Filename prefixes of Spark's data, marker and checksum files.
SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._")


def check_safe_to_overwrite(
    spark: SparkSession, path: str, *extra_prefixes: str
) -> None:
    """Raise if ``path`` contains anything but Spark output, so that a mistyped path cannot delete unrelated files."""
    unexpected = [
        name
        for name in files.children(spark, path)
        if not name.startswith(SPARK_OUTPUT_PREFIXES + extra_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not overwritten, since {unexpected[0]!r} there is not Spark output"
        )


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only Spark output."""
    check_safe_to_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Dynamically overwrite the partitions present in ``df``, leaving all others intact."""
    writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with text files from a single string column, which is read back as ``line``."""
    get_overwrite_writer(lines, path).text(path)
    return lines.sparkSession.read.text(path, lineSep="\n").toDF("line")


def write_predictions(
    scores: DataFrame, path: str, score_col: str = "score"
) -> DataFrame:
    """Overwrite ``path`` with each user's purchase probability, as CSV with the header ``userid,orderType``."""
    get_overwrite_writer(
        scores.select("userid", col(score_col).alias("orderType")), path
    ).csv(path, header=True)
    return read_predictions(scores.sparkSession, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files written by ``write_predictions``."""
    return spark.read.csv(
        path, "userid bigint, ordertype double", header=True, mode="FAILFAST"
    )
