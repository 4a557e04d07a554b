"""Column profiles computed in a single scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def column_counts(
    df: DataFrame,
    table_name: str,
    predicate: Callable[[str, DataType], Column | None],
    count_col: str = "rows",
) -> DataFrame | None:
    """``(table_name, column_name, count)`` per column, counting rows that satisfy
    ``predicate(column)``. All columns are counted in one aggregate (one scan), then
    unpivoted. Columns for which the predicate returns None are skipped; returns None
    when no column qualifies."""
    exprs = []
    for f in df.schema.fields:
        cond = predicate(f.name, f.dataType)
        if cond is not None:
            exprs.append((f.name, F.count_if(cond)))
    if not exprs:
        return None
    wide = df.agg(*[e.alias(f"c{i}") for i, (_, e) in enumerate(exprs)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias(count_col)) for i, (n, _) in enumerate(exprs)])
    )
    return wide.select(stacked.alias("s")).select(
        F.lit(table_name).alias("table_name"), F.col("s.column_name"), F.col(f"s.{count_col}")
    )
