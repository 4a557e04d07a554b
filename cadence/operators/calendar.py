"""Calendars and interval expansion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def expand_days(df: DataFrame, start: Column, end: Column, out: str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, for every row.

    Rows with a NULL bound or ``start > end`` produce nothing (Spark's ``sequence``
    would count backwards, so they are filtered first). Each row expands in place:
    no join, no shuffle.
    """
    keep = start.isNotNull() & end.isNotNull() & (start <= end)
    return df.where(keep).withColumn(out, F.explode(F.sequence(start, end)))


def month_ends_in(lo: Column, hi: Column, cap: Column | None = None) -> Column:
    """Array of the month-end dates ``e`` with ``lo <= e <= hi``.

    With ``cap`` the last month's end is replaced by ``cap`` when that is earlier
    (an unfinished month closes at the cap date). Months are stepped from their first
    day, so short months never shift later ends.
    """
    first = F.trunc(lo, "month")
    last = F.trunc(hi, "month")
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ends = F.transform(months, lambda m: F.last_day(m) if cap is None else F.least(F.last_day(m), cap))
    return F.when(lo.isNull() | hi.isNull() | (lo > hi), F.array().cast("array<date>")).otherwise(
        F.filter(ends, lambda e: (e >= lo) & (e <= hi))
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, step: str = "1 DAY", col: str = "d") -> DataFrame:
    """A small calendar of dates from ``start`` to ``end`` by ``step``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))).alias(col)
    )
