"""Defaults shared by the jobs and the names of the tables they write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cadence.plans.warehouse import Warehouse

#: Load stamp of the published warehouse build: the close of the data period.
LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

#: Default reporting date of the revenue measures: the last day of the data period.
REPORT_DATE = dt.date(2024, 12, 31)

#: Default month for partition smoke checks and partition refreshes.
SMOKE_MONTH = "2024-06"

#: Default date for picking the contract version in force.
TERMS_DATE = dt.date(2024, 6, 15)

#: Default range of the daily ARR trend line and year of the definitions comparison.
TREND_START = dt.date(2024, 1, 1)
TREND_END = dt.date(2024, 12, 31)
RECONCILIATION_YEAR = 2024

#: Tables written by the landing and cleaning jobs, per feed.
BRONZE_TABLES = {
    "distributors": "bronze.distributors",
    "sell_out": "bronze.sell_out",
    "subscription_invoices": "bronze.subscription_invoices",
    "subscription_events": "bronze.subscription_events",
    "subscription_terms": "bronze.subscription_terms",
    "telemetry_machine": "bronze.telemetry_machine",
}
SILVER_TABLES = {
    "distributors": "silver.distributors",
    "sell_out": "silver.sell_out",
    "subscription_invoices": "silver.subscription_invoices",
    "subscription_events": "silver.subscription_events",
    "subscription_terms": "silver.subscription_terms",
    "telemetry_machine": "silver.telemetry_machine",
}
MARTS_DATABASE = "marts"
UPSERT_INVOICES_TABLE = "silver.subscription_invoices_latest"


def warehouse(spark: SparkSession, root: str, loaded_at: dt.datetime | None = LOAD_TIME) -> Warehouse:
    """The lazily built warehouse over the feeds under ``root``."""
    return Warehouse.from_root(spark, root, loaded_at)
