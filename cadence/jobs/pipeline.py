"""Whole-warehouse jobs: full refresh, publishing the marts, and incremental loads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import (
    BRONZE_TABLES,
    LOAD_TIME,
    MARTS_DATABASE,
    REPORT_DATE,
    SILVER_TABLES,
    SMOKE_MONTH,
    UPSERT_INVOICES_TABLE,
    warehouse,
)
from cadence.jobs.warehouse import check_invoices
from cadence.plans.incremental import merge_into_partitions, partition_values, refresh_partitions
from cadence.plans.warehouse import Warehouse
from cadence.sources.feeds import read_feed
from cadence.sources.sinks import publish, row_count, write_month_partitioned, write_table

#: Published mart name -> warehouse model, in dependency order: each published table
#: is read back and reused by the marts after it.
MART_TABLES = (
    ("mart_dim_distributor", "dim_distributor"),
    ("mart_dim_customer", "dim_customer"),
    ("mart_dim_product_type", "dim_product_type"),
    ("mart_dim_subscription_plan", "dim_subscription_plan"),
    ("mart_fact_sell_out", "mart_sell_out"),
    ("mart_dim_vin", "mart_vin_bridge"),
    ("mart_fact_subscription_invoice", "mart_invoices"),
    ("mart_fact_subscription_events", "mart_subscription_events"),
    ("mart_fact_subscription_terms", "mart_subscription_terms"),
    ("mart_fact_telemetry_events", "mart_telemetry"),
    ("mart_fact_total_revenue", "mart_total_revenue"),
    ("mart_kpi_mrr", "daily_mrr"),
)

#: Bronze model, silver model and month column per feed.
LAYERS = (
    ("distributors", "bronze_distributors", "silver_distributors", "_snapshot_month"),
    ("sell_out", "bronze_sell_out", "silver_sell_out", "_month"),
    ("subscription_invoices", "bronze_invoices", "silver_invoices", "_month"),
    ("subscription_events", "bronze_subscription_events", "silver_subscription_events", "_month"),
    ("subscription_terms", "bronze_subscription_terms", "silver_subscription_terms", "_month"),
    ("telemetry_machine", "bronze_telemetry", "silver_telemetry", "_month"),
)

#: Silver models that look at more than one row, so that rows leave the files of their month. The
#: others are written as they are read from bronze, without a shuffle.
REGROUPED = ("silver_distributors",)


def published_warehouse(spark: SparkSession, root: str, database: str = MARTS_DATABASE) -> Warehouse:
    """The warehouse with every published mart read from its table (see
    :func:`publish_marts`); models not yet published are derived from the feeds."""
    return Warehouse.from_published(
        spark, root, {model: f"{database}.{view}" for view, model in MART_TABLES if model != "daily_mrr"}
    )


def _publish_marts(wh: Warehouse, as_of: dt.date, database: str) -> list[str]:
    names = []
    for view, model in MART_TABLES:
        df = wh.daily_mrr(as_of) if model == "daily_mrr" else getattr(wh, model)
        table = f"{database}.{view}"
        written = publish(df, table)
        if model != "daily_mrr":
            wh.materialize(model, written)
        names.append(table)
    return names


def _counts(spark: SparkSession, tables: list[str], label: str, count_col: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [row_count(spark.table(t), label, t.rsplit(".", 1)[-1], count_col) for t in tables],
    )


def publish_marts(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, database: str = MARTS_DATABASE
) -> DataFrame:
    """Publish the star schema, revenue ledger and daily MRR as named tables (replacing
    earlier versions) and count each through its name."""
    tables = _publish_marts(warehouse(spark, root), as_of, database)
    return _counts(spark, tables, "view_name", "row_count")


def build_layers(raw: Warehouse, as_of: dt.date = REPORT_DATE, database: str = MARTS_DATABASE) -> list[tuple[str, str]]:
    """Land every feed of ``raw``, clean it, then model and publish the marts, each layer reading
    the tables the previous one wrote. Returns layer and name of each written table."""
    spark, loaded_at = raw.spark, raw.loaded_at
    bronze = {}
    for feed, b_model, _s, month in LAYERS:
        bronze[b_model] = write_month_partitioned(getattr(raw, b_model), BRONZE_TABLES[feed], month)
    cleaned = Warehouse(spark, raw.raw, loaded_at, overrides=dict(bronze))
    silver = {}
    for feed, _b, s_model, month in LAYERS:
        silver[s_model] = write_month_partitioned(getattr(cleaned, s_model), SILVER_TABLES[feed], month, dealt=s_model not in REGROUPED)
    modelled = Warehouse(spark, raw.raw, loaded_at, overrides=dict(silver))
    marts = _publish_marts(modelled, as_of, database)
    return (
        [("bronze", t) for t in BRONZE_TABLES.values()]
        + [("silver", t) for t in SILVER_TABLES.values()]
        + [("marts", t) for t in marts]
    )


def build_warehouse(
    spark: SparkSession,
    root: str,
    loaded_at: dt.datetime = LOAD_TIME,
    as_of: dt.date = REPORT_DATE,
    database: str = MARTS_DATABASE,
) -> DataFrame:
    """Full refresh of every layer from the feed tables. Returns rows per written table."""
    layers = build_layers(warehouse(spark, root, loaded_at), as_of, database)
    return reduce(
        DataFrame.unionByName,
        [spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"
        ) for layer, t in layers],
    )


def build_from_landing(
    spark: SparkSession,
    lake: str,
    loaded_at: dt.datetime = LOAD_TIME,
    as_of: dt.date = REPORT_DATE,
    database: str = MARTS_DATABASE,
) -> DataFrame:
    """Full refresh of every layer from the feeds as they arrive under ``lake``: JSON lines in
    partition folders and the country lookup as CSV. Returns, for each column of each published
    table, how many rows there are and how many of them hold a value: ``table_name, column_name,
    row_count, filled_count``."""
    tables = [t for layer, t in build_layers(Warehouse.from_landing(spark, lake, loaded_at), as_of, database) if layer == "marts"]
    return reduce(DataFrame.unionByName, [_filled(spark.table(t), t.rsplit(".", 1)[-1]) for t in tables])


def _filled(df: DataFrame, name: str) -> DataFrame:
    """Rows and non-NULL values per column, in one pass over the table."""
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(f"`{c}`").alias(f"filled_{i}") for i, c in enumerate(df.columns)])
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"filled_{i}").alias("filled_count")) for i, c in enumerate(df.columns)])
    filled = counts.select("row_count", F.inline(per_column))
    return filled.select(F.lit(name).alias("table_name"), "column_name", "row_count", "filled_count")


def upsert_invoices(spark: SparkSession, root: str, target: str = UPSERT_INVOICES_TABLE) -> DataFrame:
    """Keep the latest version of each invoice by merging the invoice feed month by
    month (ascending); re-sent invoices replace older versions.

    The target is current after each batch. A feed without rows gives an empty table."""
    raw = read_feed(spark, root, "subscription_invoices")
    write_table(raw.limit(0), target, "month")
    for month in partition_values(raw, "month"):
        merge_into_partitions(target, raw.where(F.col("month") == F.lit(month)), "invoice_id", "month")
    return spark.table(target).select(*raw.columns)


def refresh_invoice_month(
    spark: SparkSession, root: str, month: str = SMOKE_MONTH, loaded_at: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Build the silver invoice table, then rebuild one month partition from that
    month's feed rows only, leaving the other partitions' files untouched."""
    full = check_invoices(spark, root, loaded_at)
    wh = warehouse(spark, root, loaded_at)
    wh.raw["subscription_invoices"] = wh.raw["subscription_invoices"].where(F.col("month") == F.lit(month))
    refreshed = refresh_partitions(SILVER_TABLES["subscription_invoices"], wh.silver_invoices, "_month")
    return refreshed.select(*full.columns)
