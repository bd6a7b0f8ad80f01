"""Streaming jobs over the action log that are stateless or keep only fixed-size aggregate state."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from funnelcast.functions.calendar import (
    epoch_day,
    format_month,
    epoch_month,
    month_start,
)
from funnelcast.operators.calendar_features import daily_spans
from funnelcast.operators.timeline import filter_by_types
from funnelcast.operators.type_features import (
    activity_block,
    compute_total_features,
    type_recency_block,
    type_share_block,
)
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, EventSettings
from funnelcast.sources.dead_letters import datable, dead_letters
from funnelcast.streaming.jobs import StreamJob, build_append_job, build_upsert_job

QUARANTINE_PARTITION = "quarantine"


def ingest_by_month(actions: DataFrame, folder: str) -> StreamJob:
    """Append each action to the ``destination`` partition for its UTC month, or to the quarantine partition.

    A single file sink handles both. Out-of-range timestamps still map to a month, possibly millions of years ahead.
    """
    month = when(col("actiontype").isNotNull(), epoch_month(epoch_day("actiontime")))
    routed_df = actions.withColumn("destination", month)
    partition_value = coalesce(
        format_month(col("destination")), lit(QUARANTINE_PARTITION)
    )
    return build_append_job(
        routed_df.withColumn("destination", partition_value), folder, "destination"
    )


def _with_dead_letter_sink(
    job: StreamJob, actions: DataFrame, folder: str
) -> StreamJob:
    return replace(
        job,
        dead_letters=build_append_job(dead_letters(actions), f"{folder}/dead_letters"),
    )


def maintain_activity_totals(
    actions: DataFrame, folder: str, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> StreamJob:
    """Maintain each user's activity totals, type shares and type recencies."""
    feature_block = (
        activity_block() | type_share_block(settings) | type_recency_block(settings)
    )
    return build_upsert_job(
        compute_total_features(actions, feature_block), ["userid"], folder
    )


def monthly_open_counts(
    actions: DataFrame, folder: str, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> StreamJob:
    """Maintain each user's monthly app open counts.

    Late rows update their event-time month. Rows with out-of-range timestamps go to the dead-letter sink.
    """
    counts = (
        filter_by_types(datable(actions), [settings.open_type])
        .groupBy(
            "userid", month_start("actiontime", settings.zone).alias("month_start")
        )
        .agg(count("*").alias("opens"))
    )
    return _with_dead_letter_sink(
        build_upsert_job(counts, ["userid", "month_start"], folder), actions, folder
    )


def browse_spans(
    actions: DataFrame, folder: str, settings: EventSettings = DEFAULT_EVENT_SETTINGS
) -> StreamJob:
    """Maintain each user's daily browsing span.

    Late rows extend the span of their event-time day. Rows with out-of-range timestamps go to the dead-letter sink.
    """
    spans = daily_spans(datable(actions), settings.browse_types, settings.zone)
    return _with_dead_letter_sink(
        build_upsert_job(spans, ["userid", "day"], folder), actions, folder
    )
