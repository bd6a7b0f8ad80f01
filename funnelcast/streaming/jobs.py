"""Shared utilities for streaming jobs: sources, checkpointing and execution."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from funnelcast.sources.commits import CommitLog, KeyedTable

log = logging.getLogger(__name__)

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Streaming state is never evicted, so it must be stored off-heap.
STATE_STORE_DEFAULTS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A configured stream writer and a function that reads its output table.

    A job stores its checkpoint and tables in one directory. They must be kept together because the tables
    detect replayed batches by batch ID. A job that can reject rows has a companion ``dead_letters`` job
    that stores them.
    """

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    dead_letters: "StreamJob | None" = None

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the job's queries, which run indefinitely unless the ``trigger`` terminates them.

        The state store defaults to RocksDB if the session does not configure one. A restarted job keeps its original store.
        """
        unset_keys = [
            key
            for key in STATE_STORE_DEFAULTS
            if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, STATE_STORE_DEFAULTS[key])
            query = (self.writer.trigger(**trigger) if trigger else self.writer).start()
        finally:
            # Safe to unset: a query copies the session config when it starts.
            for key in unset_keys:
                self.spark.conf.unset(key)
        return [
            *(self.dead_letters.start(**trigger) if self.dead_letters else ()),
            query,
        ]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the output table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        if self.dead_letters and (count := self.dead_letters.result().count()):
            log.warning("rows set aside as dead letters so far: %d", count)
        return self.result()


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def foreach_batch_writer(
    stream_df: DataFrame,
    job_dir: str,
    table: CommitLog,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build an idempotent writer that passes each uncommitted micro-batch and its tag to ``process_batch``.

    ``process_batch`` must commit that tag to ``table`` as its final step.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.has(tag):
            # Consume the replayed batch anyway: Spark commits its aggregation state only when it is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, tag)

    return stream_df.writeStream.option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    ).foreachBatch(process_if_uncommitted)


def build_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], job_dir: str
) -> StreamJob:
    """Build a job that upserts the rows of a streaming aggregation changed by each batch.

    There is no watermark, so late data is never dropped and the state holds one row per key.
    """
    table = KeyedTable(
        aggregated_df.sparkSession, f"{job_dir}/table", keys, aggregated_df.schema
    )
    writer = foreach_batch_writer(
        aggregated_df, job_dir, table, table.upsert
    ).outputMode("update")
    return StreamJob(aggregated_df.sparkSession, writer, table.read)


def build_append_job(
    stream_df: DataFrame, job_dir: str, *partition_cols: str
) -> StreamJob:
    """Build a job that appends a stream to Parquet files. The file sink's log provides exactly-once semantics."""
    spark = stream_df.sparkSession
    path = f"{job_dir}/table"
    writer = stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{job_dir}/checkpoint"
    )
    return StreamJob(
        spark,
        writer.partitionBy(*partition_cols),
        lambda: spark.read.schema(stream_df.schema).parquet(path),
    )


def replay_table(
    df: DataFrame,
    job_dir: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    num_splits: int = 2,
) -> DataFrame:
    """Replay a static table through a streaming job in hash-partitioned splits, restarting the job after each."""
    input_dir = f"{job_dir}/inbox"
    for split_index in range(num_splits):
        df.filter(pmod(xxhash64("*"), num_splits) == split_index).write.mode(
            "append"
        ).parquet(input_dir)
        result_df = build_job(
            read_file_stream(df.sparkSession, input_dir, df.schema), job_dir
        ).catch_up()
    return result_df
