"""Bronze layer: land raw feed rows unchanged, adding a month date, load time and source tag.

Every row is kept (repeats included). The text month folder value is replaced by the
first day of that month as a DATE; a malformed value fails the job rather than
landing rows under a wrong month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import month_start_from_text
from cadence.functions.literals import timestamp_literal

SOURCE_PREFIX = "ext."


def land(
    raw: DataFrame,
    *,
    month_from: str,
    month_col: str,
    source: str,
    loaded_at: dt.datetime | Column | None,
    loaded_col: str = "_loaded_at_utc",
    month_is_text: bool = True,
    keep_month_from: bool = False,
) -> DataFrame:
    """Shared landing step.

    ``month_from`` is the column holding the month (``yyyy-MM`` text, or a date when
    ``month_is_text`` is False); it is replaced by ``month_col`` unless
    ``keep_month_from``.
    """
    if month_is_text:
        month = month_start_from_text(month_from, what=month_from)
    else:
        month = F.trunc(F.col(month_from), "month")
    kept = [F.col(f"`{c}`") for c in raw.columns if keep_month_from or c != month_from]
    return raw.select(
        *kept,
        month.alias(month_col),
        timestamp_literal(loaded_at).alias(loaded_col),
        F.lit(SOURCE_PREFIX + source).alias("_source"),
    )


def bronze_distributors(raw: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Monthly CRM snapshots: ``snapshot_month`` becomes ``_snapshot_month``."""
    return land(raw, month_from="snapshot_month", month_col="_snapshot_month", source="distributors", loaded_at=loaded_at)


def bronze_sell_out(raw: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Sell-out orders. The load stamp of this feed is ``loaded_at_utc`` (no underscore)."""
    return land(
        raw, month_from="month", month_col="_month", source="sell_out", loaded_at=loaded_at, loaded_col="loaded_at_utc"
    )


def bronze_invoices(raw: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Subscription invoices."""
    return land(raw, month_from="month", month_col="_month", source="subscription_invoices", loaded_at=loaded_at)


def bronze_subscription_events(raw: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Billing lifecycle events."""
    return land(raw, month_from="month", month_col="_month", source="subscription_events", loaded_at=loaded_at)


def bronze_subscription_terms(raw: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Subscription contracts."""
    return land(raw, month_from="month", month_col="_month", source="subscription_terms", loaded_at=loaded_at)


def bronze_telemetry(raw: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Machine telemetry. Keeps ``year`` and ``day``; ``_month`` is the month of the
    arrival ``day``, not of the event time."""
    return land(
        raw,
        month_from="day",
        month_col="_month",
        source="telemetry_machine",
        loaded_at=loaded_at,
        month_is_text=False,
        keep_month_from=True,
    )
