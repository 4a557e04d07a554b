"""Jobs that read, land, clean and model the feeds.

Landing and cleaning jobs write their layer's table (partitioned by month, replacing
it) and return it read back. Gold and mart jobs return lazy DataFrames built from the
raw feeds; ``build_warehouse`` materialises them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.common import BRONZE_TABLES, LOAD_TIME, REPORT_DATE, SILVER_TABLES, SMOKE_MONTH, warehouse
from cadence.plans.silver import silver_telemetry
from cadence.sources.feeds import read_feed, read_feed_partition, register_feed, table_path
from cadence.sources.lookup import load_country_lookup as _trim_lookup
from cadence.sources.schemas import FEED_NAMES, FEEDS
from cadence.sources.sinks import by_partition, row_count, write_month_partitioned, write_table


# ------------------------------------------------------------------ sources
def load_country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The country lookup with names trimmed."""
    return _trim_lookup(read_feed(spark, root, "dim_country"))


def register_feeds(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Register the six feeds and the lookup as named tables over their files, with
    declared schemas, and count each table's rows through its name."""
    names = [register_feed(spark, n, table_path(root, n), FEEDS[n], database=database) for n in FEED_NAMES]
    counts = [row_count(spark.table(q), "table_name", n) for q, n in zip(names, FEED_NAMES)]
    return reduce(DataFrame.unionByName, counts)


def read_feed_month(spark: SparkSession, root: str, month: str = SMOKE_MONTH) -> DataFrame:
    """Every invoice feed row filed under one month, read through a filter on the
    month column."""
    return read_feed_partition(read_feed(spark, root, "subscription_invoices"), "month", month)


# ------------------------------------------------------------------ bronze
def _land(spark: SparkSession, root: str, feed: str, model: str, month_col: str, loaded_at) -> DataFrame:
    df = getattr(warehouse(spark, root, loaded_at), model)
    return write_month_partitioned(df, BRONZE_TABLES[feed], month_col)


def land_distributors(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Land distributor snapshots into ``bronze.distributors``."""
    return _land(spark, root, "distributors", "bronze_distributors", "_snapshot_month", loaded_at)


def land_sell_out(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Land sell-out orders into ``bronze.sell_out``."""
    return _land(spark, root, "sell_out", "bronze_sell_out", "_month", loaded_at)


def land_invoices(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Land subscription invoices into ``bronze.subscription_invoices``."""
    return _land(spark, root, "subscription_invoices", "bronze_invoices", "_month", loaded_at)


def land_subscription_events(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Land billing events into ``bronze.subscription_events``."""
    return _land(spark, root, "subscription_events", "bronze_subscription_events", "_month", loaded_at)


def land_subscription_terms(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Land contracts into ``bronze.subscription_terms``."""
    return _land(spark, root, "subscription_terms", "bronze_subscription_terms", "_month", loaded_at)


def land_telemetry(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Land telemetry into ``bronze.telemetry_machine``; large months are spread over
    several writers."""
    return _land(spark, root, "telemetry_machine", "bronze_telemetry", "_month", loaded_at)


# ------------------------------------------------------------------ silver
def _clean(spark: SparkSession, root: str, feed: str, model: str, month_col: str, loaded_at) -> DataFrame:
    df = getattr(warehouse(spark, root, loaded_at), model)
    return write_month_partitioned(df, SILVER_TABLES[feed], month_col)


def clean_distributors(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Deduplicate, flatten, trim and standardise distributor snapshots into
    ``silver.distributors``."""
    return _clean(spark, root, "distributors", "silver_distributors", "_snapshot_month", loaded_at)


def clean_sell_out(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Flatten, trim and standardise sell-out orders into ``silver.sell_out``."""
    return _clean(spark, root, "sell_out", "silver_sell_out", "_month", loaded_at)


def check_invoices(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Flag off-list amounts and invalid periods into ``silver.subscription_invoices``."""
    return _clean(spark, root, "subscription_invoices", "silver_invoices", "_month", loaded_at)


def clean_subscription_events(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Flatten and trim billing event attributes into ``silver.subscription_events``."""
    return _clean(spark, root, "subscription_events", "silver_subscription_events", "_month", loaded_at)


def clean_subscription_terms(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Carry contracts into ``silver.subscription_terms``."""
    return _clean(spark, root, "subscription_terms", "silver_subscription_terms", "_month", loaded_at)


def parse_telemetry(spark: SparkSession, root: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Extract payload fields and fill ids into ``silver.telemetry_machine``. Rows are dealt by
    month before they are parsed, so a feed in one large file is parsed by many tasks."""
    landed = by_partition(warehouse(spark, root, loaded_at).bronze_telemetry, "_month")
    return write_table(silver_telemetry(landed, loaded_at), SILVER_TABLES["telemetry_machine"], "_month", dealt=True)


# ------------------------------------------------------------------ gold
def dim_subscription_terms(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with their hashed surrogate key."""
    return warehouse(spark, root).dim_subscription_terms


def dim_distributor(spark: SparkSession, root: str) -> DataFrame:
    """Distributors of the latest CRM snapshot."""
    return warehouse(spark, root).dim_distributor


def fact_sell_out(spark: SparkSession, root: str) -> DataFrame:
    """Orders with key, position per customer and dealer, and primary distributor."""
    return warehouse(spark, root).fact_sell_out


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customers from their latest orders, with the primary distributor's geography."""
    return warehouse(spark, root).dim_customer


def dim_customer_backfilled(spark: SparkSession, root: str) -> DataFrame:
    """Customers with each attribute's latest non-NULL value over all orders."""
    return warehouse(spark, root).dim_customer_backfilled


def dim_product_type(spark: SparkSession, root: str) -> DataFrame:
    """Products sold, keyed by type and price."""
    return warehouse(spark, root).dim_product_type


def dim_vin(spark: SparkSession, root: str) -> DataFrame:
    """Distinct machine ids sold."""
    return warehouse(spark, root).dim_vin


def fact_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with key and the contract's key."""
    return warehouse(spark, root).fact_invoice


def fact_subscription_events(spark: SparkSession, root: str) -> DataFrame:
    """Billing events with key and the contract's key."""
    return warehouse(spark, root).fact_subscription_events


def dim_subscription_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan price history inferred from valid invoices."""
    return warehouse(spark, root).dim_subscription_plan


def fact_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry without raw payload or audit columns."""
    return warehouse(spark, root).fact_telemetry


# ------------------------------------------------------------------ marts
def mart_sell_out(spark: SparkSession, root: str) -> DataFrame:
    """Orders with customer, distributor and product keys."""
    return warehouse(spark, root).mart_sell_out


def mart_vin_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Machine to (customer, distributor) bridge."""
    return warehouse(spark, root).mart_vin_bridge


def mart_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Valid invoices attributed by machine, with plan version key."""
    return warehouse(spark, root).mart_invoices


def mart_invoices_latest_owner(spark: SparkSession, root: str) -> DataFrame:
    """Valid invoices attributed to each machine's latest buyer only."""
    return warehouse(spark, root).mart_invoices_latest_owner


def mart_invoices_strict_plan(spark: SparkSession, root: str) -> DataFrame:
    """Valid invoices matched to plan versions on plan, cycle, currency and amount."""
    return warehouse(spark, root).mart_invoices_strict_plan


def mart_subscription_events(spark: SparkSession, root: str) -> DataFrame:
    """Billing events attributed by machine."""
    return warehouse(spark, root).mart_subscription_events


def mart_subscription_terms(spark: SparkSession, root: str) -> DataFrame:
    """Contracts priced by their first valid invoice and attributed by machine."""
    return warehouse(spark, root).mart_subscription_terms


def mart_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry attributed by machine."""
    return warehouse(spark, root).mart_telemetry


def mart_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue ledger of equipment sales and paid subscriptions."""
    return warehouse(spark, root).mart_total_revenue


def daily_mrr(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each valid invoice's monthly amount on every day of its period up to ``as_of``."""
    return warehouse(spark, root).daily_mrr(as_of)
