"""Daily totals over date intervals without listing every (row, day) pair."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_interval_totals(
    df: DataFrame,
    start: Column,
    end: Column,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    lo: dt.date | Column | None,
    hi: dt.date | Column,
    *,
    day_col: str = "day",
    count_col: str = "rows",
) -> DataFrame:
    """Per group and day in ``[lo, hi]`` (no lower bound when ``lo`` is None): the number of rows whose interval
    ``[start, end]`` (both included; NULL ``end`` = open) covers the day, and the sum
    of each measure over those rows (NULL when none of them has a value).

    Each row contributes a +value at its clipped start and a -value the day after its
    clipped end. The changes are summed per (group, day) with map-side partial
    aggregation, then a running sum per group rebuilds the level, and each level is
    repeated over the days until the next change. The window sees at most one row
    per group and day, whatever the input size or skew. Integer measures give exact
    sums.
    """
    hi_c = F.lit(hi) if isinstance(hi, dt.date) else hi
    s = start if lo is None else F.greatest(start, F.lit(lo) if isinstance(lo, dt.date) else lo)
    e = F.least(F.coalesce(end, hi_c), hi_c)
    names = list(measures)
    clipped = df.where(start.isNotNull() & (s <= e)).select(
        *[F.col(g) for g in group_cols],
        s.alias("__s"),
        e.alias("__e"),
        *[measures[n].alias(f"__m_{n}") for n in names],
    )

    def change(day: Column, sign: int) -> Column:
        fields = [day.alias("day"), F.lit(sign).cast("long").alias("n")]
        for n in names:
            m = F.col(f"__m_{n}")
            fields.append((m * F.lit(sign)).alias(f"m_{n}"))
            fields.append(F.when(m.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias(f"k_{n}"))
        return F.struct(*fields)

    deltas = clipped.select(
        *[F.col(g) for g in group_cols],
        F.explode(F.array(change(F.col("__s"), 1), change(F.date_add(F.col("__e"), 1), -1))).alias("c"),
    ).select(*group_cols, "c.*")

    aggs = [F.sum("n").alias("n")]
    for n in names:
        aggs += [F.sum(f"m_{n}").alias(f"m_{n}"), F.sum(f"k_{n}").alias(f"k_{n}")]
    per_day = deltas.groupBy(*group_cols, "day").agg(*aggs)

    w = Window.partitionBy(*[F.col(g) for g in group_cols]).orderBy("day")
    running = per_day.select(
        *group_cols,
        "day",
        F.lead("day").over(w).alias("next_day"),
        F.sum("n").over(w).alias("n"),
        *[F.sum(f"m_{n}").over(w).alias(f"m_{n}") for n in names],
        *[F.sum(f"k_{n}").over(w).alias(f"k_{n}") for n in names],
    ).where(F.col("n") > 0)

    days = running.withColumn(
        day_col, F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1)))
    )
    return days.select(
        *group_cols,
        F.col(day_col),
        *[F.when(F.col(f"k_{n}") > 0, F.col(f"m_{n}")).alias(n) for n in names],
        F.col("n").alias(count_col),
    )
