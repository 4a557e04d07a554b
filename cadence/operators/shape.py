"""Column-shape operators: flattening structs, cleaning strings and flagging rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(prefix: str, path: str, struct: StructType, sep: str) -> list[tuple[str, str]]:
    out: list[tuple[str, str]] = []
    for f in struct.fields:
        name = f"{prefix}{sep}{f.name}"
        p = f"{path}.`{f.name}`"
        if isinstance(f.dataType, StructType):
            out.extend(_leaves(name, p, f.dataType, sep))
        else:
            out.append((name, p))
    return out


def flatten_columns(df: DataFrame, struct_cols: Iterable[str], sep: str = "_") -> dict[str, Column]:
    """Leaf columns of the given structs, named ``struct_field`` (nested structs
    recurse: ``customer.contact.phone`` becomes ``customer_contact_phone``)."""
    out: dict[str, Column] = {}
    schema = df.schema
    for sc in struct_cols:
        dt = schema[sc].dataType
        if not isinstance(dt, StructType):
            raise ValueError(f"{sc} is not a struct column")
        for name, path in _leaves(sc, f"`{sc}`", dt, sep):
            out[name] = F.col(path)
    return out


def flatten(df: DataFrame, struct_cols: Iterable[str], sep: str = "_") -> DataFrame:
    """Replace struct columns by their leaf fields, in one projection."""
    struct_cols = list(struct_cols)
    leaves = flatten_columns(df, struct_cols, sep)
    keep = [F.col(f"`{c}`") for c in df.columns if c not in struct_cols]
    return df.select(*keep, *[c.alias(n) for n, c in leaves.items()])


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split input over every task slot before CPU-heavy per-row work.

    A feed stored as one large row group scans as a single task; when the scan yields
    fewer partitions than the cluster has slots, rows are redistributed round-robin.
    An input already split into at least that many partitions (any large feed) is
    returned unchanged, so no shuffle is added at scale. Streams are returned
    unchanged: their micro-batches are split by the source.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def clean_strings(df: DataFrame, trim: Iterable[str] = (), fill: dict[str, str] | None = None) -> DataFrame:
    """Trim Unicode white space from the ``trim`` columns and replace NULL in the
    ``fill`` columns (trimmed as well) by their filler text, in one projection.
    Columns keep their position; an empty string is not NULL and stays empty."""
    from cadence.functions.text import trim_ws

    fill = fill or {}
    trim = set(trim) | set(fill)
    out = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if c in trim:
            col = trim_ws(col)
        if c in fill:
            col = F.coalesce(col, F.lit(fill[c]))
        out.append(col.alias(c) if c in trim else col)
    return df.select(*out)


def flag_rules(df: DataFrame, rules: dict[str, tuple[Column, str, str]], valid_col: str | None = None) -> DataFrame:
    """Add one check column per rule, ``name -> (failing_condition, bad_text, good_text)``,
    keeping all rows. With ``valid_col``, also add a boolean that is true when no rule
    fails.

    Conditions must never be NULL: guard them (``c.isNotNull() & ...``) so a value that
    cannot be shown wrong passes. Left unwrapped, a filter on ``valid_col`` stays a
    plain predicate on the input columns and reaches the file scan."""
    cols = [F.when(cond, F.lit(bad)).otherwise(F.lit(good)).alias(name) for name, (cond, bad, good) in rules.items()]
    if valid_col:
        any_fail = None
        for cond, _bad, _good in rules.values():
            any_fail = cond if any_fail is None else any_fail | cond
        cols.append((~any_fail).alias(valid_col))
    return df.select("*", *cols)
