"""Jobs on subscriptions and distributors over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.common import REPORT_DATE, warehouse
from cadence.plans import subscriptions as S
from cadence.plans.history import distributor_history as _distributor_history
from cadence.plans.incremental import INVOICE_VERSION_ORDER, latest_versions
from cadence.sources.feeds import read_feed


def _latest_invoices(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(read_feed(spark, root, "subscription_invoices"), "invoice_id", INVOICE_VERSION_ORDER)


def distributor_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distributor's past master data as dated versions."""
    return _distributor_history(warehouse(spark, root).silver_distributors)


def contract_billing_audit(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Days of each contract never billed, billed twice or billed outside it."""
    return S.billing_audit(read_feed(spark, root, "subscription_terms"), _latest_invoices(spark, root), as_of)


def usage_without_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Machines used on days that no subscription covered."""
    return S.uncovered_usage(read_feed(spark, root, "telemetry_machine"), read_feed(spark, root, "subscription_terms"))


def mrr_movements_monthly(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each month's change of invoiced MRR by new, returned, expanded, reduced and lost subscriptions."""
    return S.mrr_movements(_latest_invoices(spark, root), as_of)


def open_invoices_as_known(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unpaid invoices at each month-end per plan, as they were known on that day."""
    return S.open_invoices_as_known(read_feed(spark, root, "subscription_invoices"), as_of)


def subscription_cohort_retention(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Subscriptions of each start month and plan that still run at each later month-end."""
    return S.cohort_retention(read_feed(spark, root, "subscription_terms"), as_of)


def churn_attribution(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Ended subscriptions with what preceded their end."""
    events = warehouse(spark, root).silver_subscription_events
    terms, telemetry = read_feed(spark, root, "subscription_terms"), read_feed(spark, root, "telemetry_machine")
    return S.churn_attribution(terms, events, _latest_invoices(spark, root), telemetry, as_of)


def deferred_revenue_monthly(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Subscription money received and earned per month and plan, with the balances between them."""
    return S.deferred_revenue(_latest_invoices(spark, root), as_of)


def machine_ownership_history(spark: SparkSession, root: str) -> DataFrame:
    """Who owned each machine when, with the subscription money and use of that time."""
    sell_out, telemetry = warehouse(spark, root).silver_sell_out, read_feed(spark, root, "telemetry_machine")
    return S.machine_ownership(sell_out, _latest_invoices(spark, root), telemetry)
