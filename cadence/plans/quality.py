"""Data-quality checks on any DataFrame, returning violations or counts as DataFrames.

Checks that profile many columns do it in one aggregate per table (one scan), and
checks over several tables union their per-table results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadence.functions.dates import utc_date
from cadence.functions.json import json_field_kind, json_field_text, json_integer_text, json_is_object, parse_fields
from cadence.functions.text import trim_ws
from cadence.operators.profile import column_counts
from cadence.operators.shape import spread
from cadence.plans.silver import ALLOWED_AMOUNTS, PAYLOAD_KEYS


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, table_name: str, key: str, month: str | None = None) -> DataFrame:
    """Key groups (NULL a value) with more than one row or a NULL id.

    ``month`` is a second key column that is grouped on but not tested for NULL."""
    keys = [key] + ([month] if month else [])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = grouped.where((F.col("rows") > 1) | F.col(key).isNull())
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key_id"),
        (F.col(month) if month else F.lit(None)).cast("date").alias("key_month"),
        "rows",
    )


def whitespace_counts(df: DataFrame, table_name: str) -> DataFrame | None:
    """Per string column, rows whose non-NULL value differs from its trimmed value."""

    def pred(name: str, dtype) -> Column | None:
        if not isinstance(dtype, StringType):
            return None
        c = F.col(f"`{name}`")
        return c.isNotNull() & (c != trim_ws(c))

    return column_counts(df, table_name, pred, "rows")


def null_counts(df: DataFrame, table_name: str) -> DataFrame | None:
    """Per top-level column, rows where it is NULL."""
    return column_counts(df, table_name, lambda name, _t: F.col(f"`{name}`").isNull(), "null_rows")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table (0 for an empty one)."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    )


def distinct_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Values in use of one column with their row counts (NULL a value)."""
    return (
        df.groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
    )


def negative_or_null(df: DataFrame, table_name: str, id_col: str, amount_col: str) -> DataFrame:
    """Rows whose amount is negative or missing (zero passes)."""
    a = F.col(amount_col)
    return df.where(a.isNull() | (a < 0)).select(
        F.lit(table_name).alias("table_name"), F.col(id_col).alias("row_id"), a.alias("amount_dkk")
    )


def unexpected_amounts(invoices: DataFrame, allowed: Sequence[int] = ALLOWED_AMOUNTS) -> DataFrame:
    """Off-list amounts counted by (plan, billing cycle, amount)."""
    a = F.col("amount_dkk")
    return (
        invoices.where(a.isNotNull() & ~a.isin(*allowed))
        .groupBy("plan", "billing_cycle", "amount_dkk")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def date_order(df: DataFrame, check: str, id_col: str, first: str, second: str, *, strict: bool) -> DataFrame:
    """Rows whose second date is before the first (``strict``) or not after it.
    NULL dates are never reported."""
    a, b = F.col(first), F.col(second)
    bad = (b < a) if strict else (b <= a)
    return df.where(bad).select(
        F.lit(check).alias("check_name"), F.col(id_col).alias("row_id"), a.alias("first_date"), b.alias("second_date")
    )


def outside_partition_month(df: DataFrame, check: str, id_col: str, value_date: Column, month_col: str = "_month") -> DataFrame:
    """Rows whose business date falls outside the month partition they are filed in."""
    return df.where(F.trunc(value_date, "month") != F.col(month_col)).select(
        F.lit(check).alias("check_name"), F.col(id_col).alias("row_id"), value_date.alias("value_date"), F.col(month_col)
    )


def different_dates(df: DataFrame, check: str, id_col: str, first: Column, second: Column) -> DataFrame:
    """Rows where two dates differ; NULLs are not reported."""
    return df.where(first != second).select(
        F.lit(check).alias("check_name"), F.col(id_col).alias("row_id"), first.alias("first_date"), second.alias("second_date")
    )


def invalid_invoice_count(invoices: DataFrame) -> DataFrame:
    """Invalid invoices and their causes, in one row."""
    amount_bad = F.col("amount_check") == "incorrect amount"
    period_bad = F.col("period_check") == "invalid period"
    return invoices.agg(
        F.count_if(~F.col("valid_subscription_invoice")).alias("invalid_rows"),
        F.count_if(amount_bad).alias("incorrect_amount_rows"),
        F.count_if(period_bad).alias("invalid_period_rows"),
        F.count_if(amount_bad & period_bad).alias("both_rows"),
    )


def payload_type_conformance(telemetry: DataFrame, raw_col: str = "payload_raw") -> DataFrame:
    """Payloads that are not JSON objects, and per payload key the values that are not
    of the expected JSON type (text for every key but ``duration_min``, which must be
    an integer without fraction or exponent)."""
    doc = F.col("__doc")
    obj = json_is_object(raw_col, doc)
    counts = [F.count_if(F.col(raw_col).isNotNull() & ~obj).alias("payload_raw")]
    for key in PAYLOAD_KEYS:
        kind = json_field_kind(raw_col, key, doc)
        present = obj & kind.isNotNull() & (kind != "VOID")
        if key == "duration_min":
            text = json_field_text(raw_col, key, doc)
            ok = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)") & json_integer_text(text)
        else:
            ok = kind == "STRING"
        counts.append(F.count_if(present & ~ok).alias(key))
    wide = spread(telemetry).select(F.col(raw_col), parse_fields(raw_col, PAYLOAD_KEYS).alias("__doc")).agg(*counts)
    names = ["payload_raw", *PAYLOAD_KEYS]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("key_name"), F.col(n).alias("nonconforming_rows")) for n in names])
    )
    return wide.select(stacked.alias("s")).select("s.*")


def fact_fanout(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """How much a non-unique join key multiplied a table's rows: total rows, distinct
    non-NULL keys, keys on several rows, and the extra rows they add."""
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("k").isNotNull()).alias("distinct_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        F.sum(F.when(F.col("k").isNotNull(), F.col("n") - 1).otherwise(F.lit(0))).alias("extra_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_keys").cast("long"),
        F.col("repeated_keys").cast("long"),
        F.coalesce(F.col("extra_rows"), F.lit(0)).cast("long").alias("extra_rows"),
    )


def paid_date(col: str = "paid_at") -> Column:
    """UTC calendar day of a payment."""
    return utc_date(col)
