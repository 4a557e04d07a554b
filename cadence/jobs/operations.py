"""Operational analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.common import warehouse
from cadence.plans import analytics as A
from cadence.sources.feeds import read_feed


def vin_multi_owner(spark: SparkSession, root: str) -> DataFrame:
    """Machines attributed to several owners and the invoice money they duplicate."""
    wh = warehouse(spark, root)
    return A.vin_multi_owner(wh.mart_vin_bridge, wh.fact_invoice)


def invoice_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose subscription is missing or unknown."""
    wh = warehouse(spark, root)
    return A.invoice_orphans(wh.silver_invoices, wh.silver_subscription_terms)


def distributor_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dealers joining and leaving between consecutive CRM snapshots."""
    return A.distributor_snapshot_changes(warehouse(spark, root).silver_distributors)


def late_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Daily report of telemetry arrival delay."""
    return A.late_telemetry(read_feed(spark, root, "telemetry_machine"))


def machine_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Usage per machine and month from parsed telemetry."""
    return A.machine_usage_monthly(warehouse(spark, root).silver_telemetry)


def telemetry_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry activity per customer, distributor and month."""
    return A.telemetry_by_customer_month(warehouse(spark, root).mart_telemetry)


def daily_active_machines_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct machines reporting per event date."""
    return A.daily_active_machines_approx(read_feed(spark, root, "telemetry_machine"))


def subscription_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle row per subscription from billing events."""
    return A.subscription_lifecycle(warehouse(spark, root).silver_subscription_events)


def dedup_telemetry_events(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry with redeliveries and repeats removed (first arrival kept)."""
    return A.dedup_telemetry_events(read_feed(spark, root, "telemetry_machine"))
