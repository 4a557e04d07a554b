"""Recurring-revenue and revenue-ledger jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.common import (
    MARTS_DATABASE,
    RECONCILIATION_YEAR,
    REPORT_DATE,
    TERMS_DATE,
    TREND_END,
    TREND_START,
    warehouse,
)
from cadence.plans import measures as K
from cadence.plans.incremental import INVOICE_VERSION_ORDER, latest_versions
from cadence.sources.sinks import publish


def daily_mrr_total(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Total MRR and invoice rows per day and plan."""
    return K.daily_mrr_total(warehouse(spark, root).mart_invoices, as_of)


def period_end_mrr(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """MRR and ARR per month and plan on the month's last day."""
    return K.period_end_mrr(warehouse(spark, root).mart_invoices, as_of)


def month_end_mrr_by_plan(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """MRR at each month-end by plan from valid invoices, before attribution."""
    return K.month_end_mrr_by_plan(warehouse(spark, root).fact_invoice, as_of)


def monthly_invoice_mrr_arr(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced MRR and ARR per month of period start and plan."""
    return K.monthly_invoice_mrr_arr(warehouse(spark, root).mart_invoices)


def new_arr_first_invoice(spark: SparkSession, root: str) -> DataFrame:
    """New ARR per month from each subscription's first invoice."""
    return K.new_arr_first_invoice(warehouse(spark, root).mart_invoices)


def arr_from_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Annualised invoiced revenue per month and plan."""
    return K.arr_from_invoices(warehouse(spark, root).mart_invoices)


def arr_month_end_snapshot(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Month-end snapshot of active, non-cancelled contracts priced by valid version."""
    wh = warehouse(spark, root)
    return K.arr_month_end_snapshot(wh.mart_subscription_terms, wh.plan_versions, as_of)


def arr_by_snapshot(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Total ARR at each month-end of the snapshot."""
    return K.arr_by_snapshot(arr_month_end_snapshot(spark, root, as_of))


def arr_movement_monthly(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Month-over-month change of month-end ARR."""
    return K.arr_movement_monthly(spark, arr_by_snapshot(spark, root, as_of), as_of)


def total_arr(spark: SparkSession, root: str, on: dt.date = REPORT_DATE) -> DataFrame:
    """Point-in-time ARR by plan, priced by plan version key."""
    wh = warehouse(spark, root)
    return K.total_arr(wh.mart_subscription_terms, wh.plan_versions, on)


def total_arr_by_lookup(spark: SparkSession, root: str, on: dt.date = REPORT_DATE) -> DataFrame:
    """Point-in-time ARR by plan, priced by the version valid on the date."""
    wh = warehouse(spark, root)
    return K.total_arr_by_lookup(wh.mart_subscription_terms, wh.plan_versions, on)


def new_arr(spark: SparkSession, root: str, on: dt.date = REPORT_DATE) -> DataFrame:
    """ARR of contracts starting in the month of the date, by plan."""
    wh = warehouse(spark, root)
    return K.new_arr(wh.mart_subscription_terms, wh.plan_versions, on)


def point_in_time_mrr(spark: SparkSession, root: str, on: dt.date = REPORT_DATE) -> DataFrame:
    """Point-in-time MRR by plan."""
    return K.point_in_time_mrr(total_arr(spark, root, on))


def active_subscriptions(spark: SparkSession, root: str, on: dt.date = REPORT_DATE) -> DataFrame:
    """Active contract rows by plan on the date."""
    return K.active_subscriptions(warehouse(spark, root).mart_subscription_terms, on)


def arr_trend(
    spark: SparkSession, root: str, start: dt.date = TREND_START, end: dt.date = TREND_END
) -> DataFrame:
    """Daily point-in-time ARR by plan across a date range."""
    wh = warehouse(spark, root)
    return K.arr_trend(wh.mart_subscription_terms, wh.plan_versions, start, end)


def arr_dashboard(spark: SparkSession, root: str, start: dt.date = TREND_START, end: dt.date = TREND_END) -> DataFrame:
    """All measures of recurring revenue per day, plan and billing cycle, published as
    ``marts.arr_dashboard``."""
    wh = warehouse(spark, root)
    daily = K.arr_dashboard(wh.mart_subscription_terms, wh.plan_versions, wh.mart_invoices, start, end)
    return publish(daily, f"{MARTS_DATABASE}.arr_dashboard")


def terms_as_of(spark: SparkSession, root: str, on: dt.date = TERMS_DATE) -> DataFrame:
    """The contract version in force at the date, per subscription."""
    return K.terms_as_of(warehouse(spark, root).silver_subscription_terms, on)


def arr_definitions_reconciliation(
    spark: SparkSession, root: str, year: int = RECONCILIATION_YEAR, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """The four recurring-revenue definitions at each month-end of a year."""
    wh = warehouse(spark, root)
    snapshot = K.arr_by_snapshot(K.arr_month_end_snapshot(wh.mart_subscription_terms, wh.plan_versions, as_of))
    return K.arr_definitions_reconciliation(
        spark,
        wh.mart_subscription_terms,
        wh.plan_versions,
        snapshot,
        K.monthly_invoice_mrr_arr(wh.mart_invoices),
        K.period_end_mrr(wh.mart_invoices, as_of),
        year,
    )


def revenue_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month, source, region and country."""
    wh = warehouse(spark, root)
    return K.revenue_by_dimension(wh.mart_total_revenue, wh.dim_distributor)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger totals against the orders and invoices they come from."""
    wh = warehouse(spark, root)
    return K.revenue_reconciliation(wh.mart_total_revenue, wh.mart_sell_out, wh.mart_invoices)


def customer_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Equipment and subscription revenue per customer and month."""
    wh = warehouse(spark, root)
    order = ("updated_at", "paid_at", "status", "amount_dkk", "customer_key")
    return K.customer_revenue_monthly(wh.mart_sell_out, latest_versions(wh.mart_invoices_latest_owner, "invoice_id", order))


def subscription_churn_monthly(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Contracts ending and churning per month and plan, with the ARR churned."""
    order = ("_month", "updated_at", "status", "end_date", "plan", "billing_cycle", "plan_amount_dkk")
    terms = latest_versions(warehouse(spark, root).mart_subscription_terms, "subscription_id", order)
    return K.subscription_churn_monthly(terms, as_of)


def invoice_payment_delay(spark: SparkSession, root: str) -> DataFrame:
    """Issued, paid and unpaid invoices and days to pay per month of issue and plan,
    on the latest version of each invoice."""
    latest = latest_versions(warehouse(spark, root).silver_invoices, "invoice_id", INVOICE_VERSION_ORDER)
    return K.invoice_payment_delay(latest)


def plan_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price changes of each plan and billing cycle from the inferred price history."""
    return K.plan_price_changes(warehouse(spark, root).dim_subscription_plan)


def open_invoices_month_end(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unpaid invoices, their amount and overdue count at each month-end, per plan,
    on the latest version of each invoice."""
    latest = latest_versions(warehouse(spark, root).silver_invoices, "invoice_id", INVOICE_VERSION_ORDER)
    return K.open_invoices_month_end(latest, as_of)
