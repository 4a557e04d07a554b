"""Top-1 per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    Planned as ``row_number() = 1``, which Spark executes with a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most one row
    per key, so a hot key does not pile its rows onto one reducer.
    """
    rn = "__keep_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_snapshot(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the greatest ``col`` of the whole table.

    The one-row aggregate is broadcast (its size is exactly one row) and applied
    as a semi join, so on a table partitioned by ``col`` only that partition needs
    to be read.
    """
    latest = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(latest), on=col, how="left_semi")
