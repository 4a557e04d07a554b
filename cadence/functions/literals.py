"""Literals that must not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def timestamp_literal(ts: dt.datetime | Column | None) -> Column:
    """A TIMESTAMP literal for an instant; naive datetimes are taken as UTC.

    ``None`` gives the query's ``current_timestamp()``.
    """
    if ts is None:
        return F.current_timestamp()
    if isinstance(ts, Column):
        return ts
    aware = ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)
    delta = aware - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def date_literal(d: dt.date | Column | None) -> Column:
    """A DATE literal; ``None`` gives ``current_date()``."""
    if d is None:
        return F.current_date()
    if isinstance(d, Column):
        return d
    return F.lit(d)
