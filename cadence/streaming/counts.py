"""Hourly telemetry counts by event type, kept correct for late events."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cadence.functions.dates import utc_hour
from cadence.streaming.results import open_result, read_result
from cadence.streaming.telemetry import telemetry_stream


#: Counts as each batch writes them.
BATCH_COUNTS = StructType().add("hour", "timestamp").add("event_type", "string").add("events", "long").add("batch_id", "long").add("attempt", "long")


def hourly_event_counts(
    spark: SparkSession, source: str, result: str, checkpoint: str, *, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Count telemetry per UTC event hour and event type as files arrive.

    Each micro-batch writes the counts of its own events to ``result`` under its batch id and
    the time of the attempt. Of several attempts of a batch only the last one counts, so a replay
    after a restart cannot double-count. Counts of batches add up, so events count however late
    they come and in whatever order files are read; no state is kept. :func:`read_hourly_counts`
    adds them up.
    """
    events = telemetry_stream(spark, source, max_files_per_trigger).select(
        utc_hour("event_time").alias("hour"), "event_type"
    )

    open_result(spark, result, BATCH_COUNTS, "batch_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour", "event_type").agg(F.count(F.lit(1)).alias("events"))
        named = counts.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(time.time_ns())})
        named.write.mode("append").partitionBy("batch_id", "attempt").parquet(result)

    return (
        events.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, result: str) -> DataFrame:
    """The count per (hour, event_type) over all batches so far."""
    written = read_result(spark, result, BATCH_COUNTS)
    last = written.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return written.join(last, ["batch_id", "attempt"]).groupBy("hour", "event_type").agg(F.sum("events").cast("long").alias("events"))
