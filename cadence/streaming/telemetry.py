"""Telemetry ingestion as a stream into the parsed silver table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadence.plans.bronze import bronze_telemetry
from cadence.plans.silver import silver_telemetry
from cadence.sources.schemas import FEEDS
from cadence.streaming.results import open_result


def telemetry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw telemetry files (``year=/day=`` folders) as they arrive."""
    reader = spark.readStream.schema(FEEDS["telemetry_machine"].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_telemetry(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    loaded_at: dt.datetime | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse newly arrived telemetry with the silver rules and append it to ``target``
    (Parquet, partitioned by ``_month``).

    The file sink commits each micro-batch in its metadata log together with the
    source offsets in ``checkpoint``, so a stop after any batch and a restart neither
    loses nor duplicates rows; repeats in the input stay repeats.
    """
    parsed = silver_telemetry(bronze_telemetry(telemetry_stream(spark, source, max_files_per_trigger), loaded_at), loaded_at)
    open_result(spark, target, parsed.schema, "_month")
    return (
        parsed.writeStream.format("parquet")
        .partitionBy("_month")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
