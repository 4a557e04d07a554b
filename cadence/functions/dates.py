"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MONTH_TEXT = r"^[0-9]{4}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start_from_text(col: Column | str, what: str = "month") -> Column:
    """First day of a ``yyyy-MM`` folder value as a DATE.

    Any other form (``202401``, `` 2024-01``, ``2024-13``) raises instead of giving
    a wrong or NULL month; NULL stays NULL.
    """
    c = _c(col)
    parsed = F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")
    ok = c.rlike(_MONTH_TEXT) & parsed.isNotNull()
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(ok, parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what} value, expected yyyy-MM: "), c)).cast("date"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def month_end(d: Column | str) -> Column:
    """Last day of the month of a date."""
    return F.last_day(_c(d))
