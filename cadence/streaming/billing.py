"""Billing events ingested as a stream, with exact redeliveries dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadence.plans.bronze import bronze_subscription_events
from cadence.plans.silver import silver_subscription_events
from cadence.sources.schemas import FEEDS
from cadence.streaming.results import open_result


def ingest_billing_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    loaded_at: dt.datetime | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean newly arrived billing events and append them to ``target``, writing each
    distinct input row once.

    Rows equal in every input column are recognised across micro-batches and
    restarts: the rows already seen are kept in the checkpointed state of the
    de-duplication, keyed by the whole row. Rows differing in any column are kept.
    """
    reader = spark.readStream.schema(FEEDS["subscription_events"].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    distinct = raw.dropDuplicates(raw.columns)
    cleaned = silver_subscription_events(bronze_subscription_events(distinct, loaded_at), loaded_at)
    open_result(spark, target, cleaned.schema, "_month")
    return (
        cleaned.writeStream.format("parquet")
        .partitionBy("_month")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
