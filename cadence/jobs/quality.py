"""Data-quality jobs over the silver tables (computed from the feeds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import warehouse
from cadence.plans import quality as Q
from cadence.plans.warehouse import Warehouse
from cadence.sources.feeds import read_feed


def _silver(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "clean_distributors": wh.silver_distributors,
        "clean_sell_out": wh.silver_sell_out,
        "check_invoices": wh.silver_invoices,
        "clean_subscription_events": wh.silver_subscription_events,
        "clean_subscription_terms": wh.silver_subscription_terms,
        "parse_telemetry": wh.silver_telemetry,
    }


#: Intended key of each silver table.
SILVER_KEYS = {
    "clean_distributors": ("dealer_id", "_snapshot_month"),
    "clean_sell_out": ("order_id", None),
    "check_invoices": ("invoice_id", None),
    "clean_subscription_events": ("event_id", None),
    "clean_subscription_terms": ("subscription_id", None),
    "parse_telemetry": ("event_id", None),
}


def dq_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and NULL intended keys in every silver table."""
    t = _silver(warehouse(spark, root))
    return Q.union_all([Q.primary_key_violations(t[n], n, k, m) for n, (k, m) in SILVER_KEYS.items()])


def dq_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Values with stray edge white space, per string column of every silver table."""
    frames = [Q.whitespace_counts(df, n) for n, df in _silver(warehouse(spark, root)).items()]
    return Q.union_all([f for f in frames if f is not None]).where(F.col("rows") > 0)


def dq_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per column of every silver table (columns with NULLs only)."""
    frames = [Q.null_counts(df, n) for n, df in _silver(warehouse(spark, root)).items()]
    return Q.union_all([f for f in frames if f is not None]).where(F.col("null_rows") > 0)


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every silver table."""
    return Q.row_counts(_silver(warehouse(spark, root)))


#: Columns whose vocabulary drives joins and pricing.
VOCABULARY_COLUMNS = (
    ("clean_distributors", "country"),
    ("clean_distributors", "billing_address_country_code"),
    ("clean_sell_out", "dealer_country"),
    ("clean_sell_out", "product_product_type"),
    ("check_invoices", "plan"),
    ("check_invoices", "billing_cycle"),
    ("check_invoices", "amount_dkk"),
)


def dq_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Values in use, with counts, of the join and pricing vocabulary columns."""
    t = _silver(warehouse(spark, root))
    return Q.union_all([Q.distinct_values(t[n], n, c) for n, c in VOCABULARY_COLUMNS])


def dq_negative_or_null_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and invoices with a negative or missing amount."""
    wh = warehouse(spark, root)
    return Q.negative_or_null(wh.silver_sell_out, "clean_sell_out", "order_id", "product_list_price_dkk").unionByName(
        Q.negative_or_null(wh.silver_invoices, "check_invoices", "invoice_id", "amount_dkk")
    )


def dq_unexpected_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Off-list invoice amounts by plan, cycle and amount."""
    return Q.unexpected_amounts(warehouse(spark, root).silver_invoices)


def dq_date_order(spark: SparkSession, root: str) -> DataFrame:
    """Activation before contract; invoice periods and contracts ending on or before
    their start."""
    wh = warehouse(spark, root)
    return Q.union_all(
        [
            Q.date_order(wh.silver_sell_out, "activation_before_contract", "order_id", "contract_date", "activate_date", strict=True),
            Q.date_order(wh.silver_invoices, "period_end_not_after_start", "invoice_id", "period_start", "period_end", strict=False),
            Q.date_order(
                wh.silver_subscription_terms, "contract_end_not_after_start", "subscription_id", "start_date", "end_date", strict=False
            ),
        ]
    )


def dq_partition_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders and invoices filed under a month other than their business date's."""
    wh = warehouse(spark, root)
    return Q.outside_partition_month(
        wh.silver_sell_out, "contract_date_outside_month", "order_id", F.col("contract_date")
    ).unionByName(Q.outside_partition_month(wh.silver_invoices, "paid_at_outside_month", "invoice_id", Q.paid_date()))


def dq_same_date(spark: SparkSession, root: str) -> DataFrame:
    """Invoices not paid on their period start; telemetry whose event date is not its
    arrival day."""
    wh = warehouse(spark, root)
    return Q.different_dates(
        wh.silver_invoices, "paid_not_on_period_start", "invoice_id", Q.paid_date(), F.col("period_start")
    ).unionByName(
        Q.different_dates(wh.silver_telemetry, "event_date_not_day", "event_id", F.col("event_date"), F.col("day"))
    )


def dq_invalid_invoice_count(spark: SparkSession, root: str) -> DataFrame:
    """Invalid invoices and their causes."""
    return Q.invalid_invoice_count(warehouse(spark, root).silver_invoices)


def dq_type_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry payloads that are not JSON objects and values of the wrong JSON type."""
    return Q.payload_type_conformance(read_feed(spark, root, "telemetry_machine"))


def dq_fact_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Row duplication caused by non-unique join keys in the marts and dimensions."""
    wh = warehouse(spark, root)
    checks = [
        (wh.mart_sell_out, "mart_sell_out", "order_key"),
        (wh.mart_invoices, "mart_invoices", "invoice_key"),
        (wh.mart_subscription_events, "mart_subscription_events", "subscription_event_key"),
        (wh.mart_subscription_terms, "mart_subscription_terms", "subscription_key"),
        (wh.mart_telemetry, "mart_telemetry", "machine_event_id"),
        (wh.dim_product_type, "dim_product_type", "product_type_key"),
        (wh.dim_customer, "dim_customer", "customer_key"),
        (wh.mart_vin_bridge, "mart_vin_bridge", "vin"),
    ]
    return Q.union_all([Q.fact_fanout(df, n, k) for df, n, k in checks])
