"""Structured Streaming jobs: incremental ingestion into the silver layer and
late-data-tolerant counts. Each runs to the end of the available input
(``availableNow``) and can be stopped and restarted from its checkpoint."""

from cadence.streaming.billing import ingest_billing_events
from cadence.streaming.counts import hourly_event_counts, read_hourly_counts
from cadence.streaming.results import read_result
from cadence.streaming.telemetry import ingest_telemetry

__all__ = ["hourly_event_counts", "ingest_billing_events", "ingest_telemetry", "read_hourly_counts", "read_result"]
