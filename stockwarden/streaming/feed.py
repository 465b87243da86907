"""Read the scanner feed with Structured Streaming."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockwarden.functions.clock import UTC_OFFSET
from stockwarden.functions.logic import null_as_false
from stockwarden.operators.clocks import ingestion_delay
from stockwarden.operators.ingest import cast_events
from stockwarden.policy import Policy
from stockwarden.sources.schemas import TABLES, to_ddl

LIVE = "live"
CHECKPOINTS = "_checkpoints"

# A backlog is processed in micro-batches of about this many bytes per core.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_event_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """The typed events of ``raw_events.parquet``, a file or a folder that files keep landing in."""
    reader = spark.readStream.schema(to_ddl(TABLES["raw_events"]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # The file source requires a folder or a glob. Use a glob, which also matches a single file.
    escaped_dir = re.sub(r"([\[\]{}*?\\])", r"\\\1", data_dir.rstrip("/"))
    return cast_events(reader.parquet(f"{escaped_dir}/{{raw_events.parquet}}"))


def is_timely(policy: Policy) -> Column:
    """Return whether an event's ingestion delay is within the allowed range; never null.

    Event time may lag arrival by up to the maximum scanner buffering time plus the UTC offset,
    but must not be later than arrival.
    """
    max_delay = timedelta(hours=policy.longest_buffer_hours) + UTC_OFFSET
    return null_as_false(ingestion_delay().between(timedelta(), max_delay))


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as "1 minute".
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )
