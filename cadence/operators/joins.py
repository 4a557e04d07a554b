"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default bound, in bytes, under which a lookup is broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int:
    """Spark's own size estimate of a DataFrame (the statistic its planner compares
    with ``spark.sql.autoBroadcastJoinThreshold``); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, *, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its size is shown to be within bounds.

    By default the bound is checked on Spark's size estimate, which for a file
    scan grows with the files read. With ``max_rows`` the rows are counted as well
    (reading at most ``max_rows + 1`` of them). Beyond the bound the DataFrame is
    returned unhinted: Spark then plans a sort-merge join, or switches to a
    broadcast at runtime once adaptive execution has measured the side.
    """
    if estimated_size(df) > max_bytes:
        return df
    if max_rows is not None and df.limit(max_rows + 1).count() > max_rows:
        return df
    return F.broadcast(df)


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, key: Column, code_col: str, value_col: str, out: str, fallback: Column
) -> DataFrame:
    """Standardise a column through a code -> value lookup, keeping ``fallback`` when
    nothing matches. ``key`` is the expression compared with ``code_col``."""
    lk = lookup.select(F.col(code_col).alias(f"__{out}_code"), F.col(value_col).alias(f"__{out}_value"))
    joined = df.join(lk, key == F.col(f"__{out}_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col(f"__{out}_value"), fallback)).drop(
        f"__{out}_code", f"__{out}_value"
    )
