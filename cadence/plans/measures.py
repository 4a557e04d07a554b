"""Recurring-revenue measures: MRR and ARR under their several business definitions.

The definitions disagree on purpose and are kept apart:

* daily MRR spreads each valid invoice over its billing period (``daily_mrr``); a
  month or year takes its last day's value, never a sum over days;
* invoiced MRR/ARR books each invoice in the month its period starts;
* the month-end snapshot prices active, non-cancelled contracts by the plan version
  valid that day;
* point-in-time ARR prices contracts active on a date by their plan version key,
  whatever their status.

Money sums are exact integers where the definition allows (twelve times MRR is an
integer for monthly, quarterly and yearly cycles) and are divided once at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.cycles import annual_factor, annualise
from cadence.functions.dates import utc_date
from cadence.functions.literals import date_literal
from cadence.operators.calendar import month_ends_in
from cadence.operators.intervals import daily_interval_totals
from cadence.operators.top import keep_first
from cadence.plans.marts import active_invoice_rows, mart_total_revenue, mrr_units

#: First month of the month-end ARR snapshot calendar.
SNAPSHOT_START = dt.date(2020, 1, 1)

#: Lower-cased contract statuses that remove a contract from the month-end snapshot.
INACTIVE_STATUSES: tuple[str, ...] = ("cancelled", "churned")

#: Lower-cased cycles treated as monthly / yearly by the month-end snapshot; any other
#: cycle (quarterly included) is priced as if monthly.
SNAPSHOT_MONTHLY: tuple[str, ...] = ("monthly", "month")
SNAPSHOT_YEARLY: tuple[str, ...] = ("annual", "yearly", "year")


def _month_of(col: str) -> Column:
    return F.trunc(F.col(col), "month")


# --------------------------------------------------------------------- daily MRR family
def daily_mrr_total(invoices_mart: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Total MRR per day and plan, equal to the daily invoice spread summed, computed
    from start/end changes so no invoice-day row is ever produced."""
    cut = date_literal(as_of)
    rows = active_invoice_rows(invoices_mart, cut)
    totals = daily_interval_totals(
        rows,
        F.col("period_start"),
        F.least(F.col("period_end"), cut),
        ["plan"],
        {"units": mrr_units(F.col("amount_dkk"), F.col("billing_cycle"))},
        None,
        cut,
        day_col="period_date",
        count_col="invoice_rows",
    )
    return totals.select(
        "period_date", "plan", (F.col("units") / F.lit(12.0)).alias("mrr_dkk"), F.col("invoice_rows").cast("long")
    )


def _month_end_mrr(rows: DataFrame, cut: Column, date_col: str, by: Sequence[str] = ("plan",)) -> DataFrame:
    ends = month_ends_in(F.col("period_start"), F.least(F.col("period_end"), cut), cap=cut)
    exploded = rows.select(
        *by, mrr_units(F.col("amount_dkk"), F.col("billing_cycle")).alias("units"), F.explode(ends).alias(date_col)
    )
    return exploded.groupBy(date_col, *by).agg(F.sum("units").alias("units"))


def period_end_mrr(
    invoices_mart: DataFrame, as_of: dt.date | Column | None = None, grain: str = "month", by: Sequence[str] = ("plan",)
) -> DataFrame:
    """MRR per calendar month (or year, ``grain="year"``) and plan (or ``by`` columns), taken on the
    period's last day (``as_of`` for the unfinished period), never summed over days.
    Each invoice row is expanded to the month-ends it covers (at most one row per
    month) instead of to every day; a year keeps only its closing day."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    cut = date_literal(as_of)
    agg = _month_end_mrr(active_invoice_rows(invoices_mart, cut), cut, "period_end_date", by)
    if grain == "year":
        year_end = F.least(F.make_date(F.year("period_end_date"), F.lit(12), F.lit(31)), cut)
        agg = agg.where(F.col("period_end_date") == year_end)
    return agg.select(
        F.trunc("period_end_date", grain).alias(grain),
        *by,
        "period_end_date",
        (F.col("units") / F.lit(12.0)).alias("mrr_dkk"),
        F.col("units").cast("double").alias("arr_dkk"),
    )


def month_end_mrr_by_plan(fact_invoice: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """MRR at each month-end by plan from valid invoices alone, before any attribution
    join (rows repeated by contract versions stay repeated)."""
    cut = date_literal(as_of)
    valid = fact_invoice.where(F.col("valid_subscription_invoice"))
    agg = _month_end_mrr(active_invoice_rows(valid, cut), cut, "month_end")
    return agg.select(
        "month_end",
        "plan",
        (F.col("units") / F.lit(12.0)).alias("mrr_dkk"),
        F.col("units").cast("double").alias("arr_dkk"),
    )


# --------------------------------------------------------------------- invoiced measures
def monthly_invoice_mrr_arr(invoices_mart: DataFrame, by: Sequence[str] = ("plan",)) -> DataFrame:
    """Invoiced MRR and ARR per month of period start (and ``by`` columns); a yearly
    invoice counts only in the month its period starts."""
    agg = invoices_mart.groupBy(_month_of("period_start").alias("month"), *by).agg(
        F.sum(mrr_units(F.col("amount_dkk"), F.col("billing_cycle"))).alias("units")
    )
    return agg.select(
        "month", *by, (F.col("units") / F.lit(12.0)).alias("mrr_dkk"), F.col("units").cast("double").alias("arr_dkk")
    )


def new_arr_first_invoice(invoices_mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """New ARR per month (and ``by`` columns of that invoice): the annualised amount of each subscription's earliest
    invoice (by period start, NULL first, then invoice id), booked in its month."""
    fields = dict.fromkeys(["period_start", "invoice_id", "amount_dkk", "billing_cycle", *by])
    first = (
        invoices_mart.where(F.col("subscription_key").isNotNull())
        .groupBy("subscription_key")
        .agg(F.min(F.struct(*fields)).alias("f"))
    )
    annual = mrr_units(F.col("f.amount_dkk"), F.col("f.billing_cycle"))
    return first.groupBy(F.trunc("f.period_start", "month").alias("month"), *[F.col(f"f.{c}") for c in by]).agg(
        F.sum(annual).alias("new_arr_dkk"), F.count(F.lit(1)).alias("new_subscriptions")
    )


def arr_from_invoices(
    invoices_mart: DataFrame, by: Sequence[str] = ("plan",), factors: Mapping[str, int] | None = None
) -> DataFrame:
    """Annualised invoiced revenue per month of period start (and ``by`` columns):
    yearly invoices count once, every other cycle twelve times (quarterly included,
    which overstates it threefold). Pass ``factors=CYCLE_AWARE_ANNUAL_FACTORS`` for
    cycle-aware annualisation."""
    annual = annualise(F.col("amount_dkk"), "billing_cycle", factors)
    return invoices_mart.groupBy(_month_of("period_start").alias("month"), *by).agg(
        F.sum(annual).cast("long").alias("arr_dkk")
    )


# --------------------------------------------------------------------- month-end snapshot
def arr_month_end_snapshot(
    terms_mart: DataFrame,
    plans: DataFrame,
    as_of: dt.date | Column | None = None,
    *,
    start: dt.date = SNAPSHOT_START,
) -> DataFrame:
    """Active, non-cancelled contracts at every month-end from ``start`` through
    ``as_of``'s month, priced by the plan version (same plan and cycle) valid that day.

    Today's status applies to every month-end. Overlapping versions repeat a row,
    gaps drop it. Each contract row expands only to the month-ends it covers, and
    the versions join on (plan, cycle) with the validity range as a residual filter.
    """
    cut = date_literal(as_of)
    last_end = F.last_day(cut)
    status = F.lower(F.col("status"))
    live = terms_mart.where(F.col("status").isNull() | ~status.isin(*INACTIVE_STATUSES))
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.coalesce(F.col("end_date"), last_end), last_end)
    exploded = live.where(F.col("start_date").isNotNull()).select(
        "subscription_key", "vin", "plan", "billing_cycle", F.explode(month_ends_in(lo, hi)).alias("snapshot_date")
    )
    v = plans.select(
        F.col("plan").alias("__vp"), F.col("billing_cycle").alias("__vc"), "amount_dkk", "valid_from", "valid_to"
    )
    priced = exploded.join(
        v,
        (exploded["plan"] == F.col("__vp"))
        & (exploded["billing_cycle"] == F.col("__vc"))
        & F.col("snapshot_date").between(F.col("valid_from"), F.col("valid_to")),
        "inner",
    )
    c = F.lower(F.col("billing_cycle"))
    amount = F.col("amount_dkk")
    mrr = F.when(c.isin(*SNAPSHOT_YEARLY), amount.cast("double") / F.lit(12.0)).otherwise(amount.cast("double"))
    arr = F.when(c.isin(*SNAPSHOT_YEARLY), amount).otherwise(amount * F.lit(12))
    return priced.select(
        "snapshot_date", "subscription_key", "vin", "plan", "billing_cycle", "amount_dkk",
        mrr.alias("mrr_dkk"), arr.cast("long").alias("arr_dkk"),
    )


def arr_by_snapshot(snapshot: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total ARR and number of snapshot rows per month-end (and ``by`` columns)."""
    return snapshot.groupBy("snapshot_date", *by).agg(
        F.sum("arr_dkk").alias("arr_dkk"), F.count(F.lit(1)).alias("subscriptions")
    )


def month_end_calendar(spark: SparkSession, first: dt.date | Column, last: dt.date | Column) -> DataFrame:
    """Month-end dates from ``first``'s month through ``last``'s month."""
    f = date_literal(first)
    l_ = date_literal(last)
    months = F.sequence(F.trunc(f, "month"), F.trunc(l_, "month"), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("m")).select(F.last_day("m").alias("snapshot_date"))


def arr_movement_monthly(
    spark: SparkSession, by_snapshot: DataFrame, as_of: dt.date | Column | None = None, *, start: dt.date = SNAPSHOT_START
) -> DataFrame:
    """Month-over-month ARR change at month-ends (0 ARR where no contract is priced).

    The calendar holds one row per month, so the ordered window over it is tiny."""
    cal = month_end_calendar(spark, start, date_literal(as_of))
    filled = cal.join(by_snapshot.select("snapshot_date", "arr_dkk"), "snapshot_date", "left").select(
        "snapshot_date", F.coalesce(F.col("arr_dkk"), F.lit(0)).cast("long").alias("arr_dkk")
    )
    prev = F.lag("arr_dkk").over(Window.orderBy("snapshot_date"))
    return filled.select(
        "snapshot_date", "arr_dkk", prev.alias("previous_arr_dkk"), (F.col("arr_dkk") - prev).alias("change_dkk")
    )


# --------------------------------------------------------------------- point-in-time measures
def active_on(terms_mart: DataFrame, on: dt.date | Column) -> DataFrame:
    """Contract rows active on a date: started, and not yet ended (NULL end = open)."""
    d = date_literal(on)
    return terms_mart.where((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d)))


def priced_by_plan_key(terms: DataFrame, plans: DataFrame, factors: Mapping[str, int] | None = None) -> DataFrame:
    """Contract rows left-joined to plan versions on the plan key (one row per match),
    with ``annual`` = the version's amount annualised by the contract's cycle (yearly
    once, any other cycle twelve times, unless a cycle table ``factors`` is given)."""
    p = plans.select(F.col("subscription_plan_key").alias("__pk"), F.col("amount_dkk").alias("__price"))
    joined = terms.join(p, terms["subscription_plan_key"] == F.col("__pk"), "left")
    return joined.withColumn("annual", annualise(F.col("__price"), "billing_cycle", factors).cast("long")).drop(
        "__pk", "__price"
    )


def total_arr(
    terms_mart: DataFrame,
    plans: DataFrame,
    on: dt.date | Column,
    by: Sequence[str] = ("plan",),
    factors: Mapping[str, int] | None = None,
) -> DataFrame:
    """Point-in-time ARR by plan: contracts active on ``on`` (any status, every row),
    priced by their plan version key; NULL for a plan with no priced row."""
    priced = priced_by_plan_key(active_on(terms_mart, on), plans, factors)
    return priced.groupBy(*by).agg(F.sum("annual").alias("total_arr_dkk"))


def total_arr_by_lookup(
    terms_mart: DataFrame, plans: DataFrame, on: dt.date | Column, by: Sequence[str] = ("plan",)
) -> DataFrame:
    """Point-in-time ARR by plan, pricing each active contract by the version valid on
    ``on`` for its plan and cycle. Two distinct prices for a pair that an active
    contract uses fail the job."""
    d = date_literal(on)
    prices = (
        plans.where((F.col("valid_from") <= d) & (F.col("valid_to") >= d))
        .groupBy(F.col("plan").alias("__lp"), F.col("billing_cycle").alias("__lc"))
        .agg(F.count_distinct("amount_dkk").alias("__n"), F.max("amount_dkk").alias("__price"))
    )
    active = active_on(terms_mart, d)
    joined = active.join(
        prices, (active["plan"] == F.col("__lp")) & (active["billing_cycle"] == F.col("__lc")), "left"
    )
    price = F.when(
        F.col("__n") > 1,
        F.raise_error(
            F.concat(
                F.lit("several prices on the date for plan "), F.coalesce(F.col("plan"), F.lit("NULL")),
                F.lit(" and cycle "), F.coalesce(F.col("billing_cycle"), F.lit("NULL")),
            )
        ).cast("long"),
    ).otherwise(F.col("__price"))
    annual = (price * annual_factor("billing_cycle")).cast("long")
    return joined.groupBy(*by).agg(F.sum(annual).alias("total_arr_dkk"))


def new_arr(terms_mart: DataFrame, plans: DataFrame, on: dt.date | Column, by: Sequence[str] = ("plan",)) -> DataFrame:
    """Annualised plan price of contracts starting in ``on``'s calendar month."""
    d = date_literal(on)
    starting = terms_mart.where(F.col("start_date").between(F.trunc(d, "month"), F.last_day(d)))
    return priced_by_plan_key(starting, plans).groupBy(*by).agg(F.sum("annual").alias("new_arr_dkk"))


def point_in_time_mrr(total: DataFrame) -> DataFrame:
    """One twelfth of point-in-time ARR, keeping the slicing columns of ``total``."""
    keys = [c for c in total.columns if c != "total_arr_dkk"]
    return total.select(*keys, (F.col("total_arr_dkk") / F.lit(12.0)).alias("mrr_dkk"))


def active_subscriptions(terms_mart: DataFrame, on: dt.date | Column, by: Sequence[str] = ("plan",)) -> DataFrame:
    """Active contract rows (not distinct ids) per plan (or ``by`` columns) on ``on``."""
    return active_on(terms_mart, on).groupBy(*by).agg(F.count(F.lit(1)).alias("active_subscriptions"))


def arr_trend(
    terms_mart: DataFrame, plans: DataFrame, start: dt.date, end: dt.date, by: Sequence[str] = ("plan",)
) -> DataFrame:
    """Point-in-time ARR by plan (or ``by`` columns) for every day of ``[start, end]``.

    Equal to :func:`total_arr` run on each day, computed from each contract's start
    and end changes with a running sum per group instead of one pass per day."""
    priced = priced_by_plan_key(terms_mart, plans)
    totals = daily_interval_totals(
        priced, F.col("start_date"), F.col("end_date"), list(by), {"annual": F.col("annual")}, start, end
    )
    return totals.select("day", *by, F.col("annual").alias("total_arr_dkk"))


DASHBOARD_MEASURES = ("total_arr_dkk", "new_arr_dkk", "active_subscriptions", "invoiced_mrr", "first_invoice_arr_dkk")


def arr_dashboard(terms_mart: DataFrame, plans: DataFrame, invoices_mart: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """All measures of recurring revenue per day, plan and billing cycle, so that slices add up.

    Plan and cycle are the contract's for point-in-time ARR, new ARR, active contracts and MRR,
    and the invoice's for invoiced MRR and first-invoice ARR. Monthly measures repeat on each day
    of their month. A day has a row for a plan and cycle if any measure has rows for them."""
    by = ["plan", "billing_cycle"]
    priced = priced_by_plan_key(terms_mart, plans)
    ends = [F.col("start_date"), F.col("end_date")]
    billed = active_invoice_rows(invoices_mart, end)
    units = {"invoiced_mrr": mrr_units(F.col("amount_dkk"), F.col("billing_cycle"))}
    month = F.trunc("start_date", "month").alias("month")
    monthly = [
        priced.where("start_date is not null").groupBy(month, *by).agg(F.sum("annual").alias("new_arr_dkk")),
        new_arr_first_invoice(invoices_mart, by).withColumnRenamed("new_arr_dkk", "first_invoice_arr_dkk").where("month is not null"),
    ]
    days = F.sequence(F.greatest("month", F.lit(start)), F.least(F.last_day("month"), F.lit(end)))
    within = (F.col("month") <= F.lit(end)) & (F.last_day("month") >= F.lit(start))
    parts = [
        daily_interval_totals(priced, *ends, by, {"total_arr_dkk": F.col("annual")}, start, end).drop("rows"),
        daily_interval_totals(terms_mart, *ends, by, {}, start, end, count_col="active_subscriptions"),
        daily_interval_totals(billed, F.col("period_start"), F.col("period_end"), by, units, start, end).drop("rows"),
        *[m.where(within).withColumn("day", F.explode(days)).drop("month", "new_subscriptions") for m in monthly],
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = rows.groupBy("day", *by).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in DASHBOARD_MEASURES])
    return sums.select(
        "day", *by, "total_arr_dkk", "new_arr_dkk", "active_subscriptions", (F.col("total_arr_dkk") / 12).alias("mrr_dkk"),
        (F.col("invoiced_mrr") / 12).alias("invoiced_mrr_dkk"), "first_invoice_arr_dkk",
    )


def terms_as_of(terms: DataFrame, on: dt.date | Column, mode: str = "latest") -> DataFrame:
    """The contract version in force at ``on`` for each subscription id (NULL one id).

    ``mode="latest"``: among versions filed in or before ``on``'s month, the latest
    month, then latest update, then latest creation. ``mode="same_month"``: only
    versions filed in ``on``'s month compete (a subscription without one is absent)."""
    d = date_literal(on)
    if mode == "latest":
        filed = terms.where(F.col("_month") <= F.trunc(d, "month"))
    elif mode == "same_month":
        filed = terms.where(F.col("_month") == F.trunc(d, "month"))
    else:
        raise ValueError("mode must be 'latest' or 'same_month'")
    return keep_first(
        filed,
        ["subscription_id"],
        [F.col("_month").desc_nulls_last(), F.col("updated_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()],
    )


def arr_definitions_reconciliation(
    spark: SparkSession,
    terms_mart: DataFrame,
    plans: DataFrame,
    by_snapshot: DataFrame,
    invoice_measure: DataFrame,
    period_end: DataFrame,
    year: int,
) -> DataFrame:
    """The four recurring-revenue definitions side by side at each month-end of a year.

    Point-in-time ARR on each month-end comes from one pass over the priced contracts,
    each expanded only to the month-ends of the year it is active on."""
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    cal = month_end_calendar(spark, first, last).withColumnRenamed("snapshot_date", "month_end")
    priced = priced_by_plan_key(terms_mart.where(F.col("start_date").isNotNull()), plans)
    lo = F.greatest(F.col("start_date"), F.lit(first))
    hi = F.least(F.coalesce(F.col("end_date"), F.lit(last)), F.lit(last))
    pit = (
        priced.select("annual", F.explode(month_ends_in(lo, hi)).alias("month_end"))
        .groupBy("month_end")
        .agg(F.sum("annual").alias("pit"))
    )
    snap = by_snapshot.select(F.col("snapshot_date").alias("month_end"), F.col("arr_dkk").alias("snap"))
    inv = invoice_measure.groupBy(F.last_day("month").alias("month_end")).agg(F.sum("arr_dkk").alias("inv"))
    dmrr = period_end.groupBy(F.last_day("month").alias("month_end")).agg(F.sum("arr_dkk").alias("dmrr"))
    out = cal.join(snap, "month_end", "left").join(pit, "month_end", "left").join(inv, "month_end", "left").join(
        dmrr, "month_end", "left"
    )
    return out.select(
        "month_end",
        F.coalesce(F.col("snap"), F.lit(0)).cast("long").alias("snapshot_arr_dkk"),
        F.coalesce(F.col("pit"), F.lit(0)).cast("long").alias("point_in_time_arr_dkk"),
        F.coalesce(F.col("inv"), F.lit(0.0)).cast("double").alias("invoice_arr_dkk"),
        F.coalesce(F.col("dmrr"), F.lit(0.0)).cast("double").alias("daily_mrr_arr_dkk"),
    )


# --------------------------------------------------------------------- revenue ledger
def revenue_by_dimension(
    revenue: DataFrame, distributors: DataFrame, by: Sequence[str] = ("revenue_source", "region", "country")
) -> DataFrame:
    """Revenue by month and ``by`` columns: by default the source and the
    distributor's region and country."""
    d = distributors.select(F.col("distributor_id").alias("__did"), "region", "country")
    joined = revenue.join(d, revenue["distributor_id"] == F.col("__did"), "left")
    return joined.groupBy(F.trunc("revenue_date", "month").alias("month"), *by).agg(F.sum("revenue_dkk").alias("revenue_dkk"), F.count(F.lit(1)).alias("ledger_rows"))


def revenue_reconciliation(revenue: DataFrame, sell_out_mart: DataFrame, invoices_mart: DataFrame) -> DataFrame:
    """Ledger totals next to the totals of the rows they were built from, per source."""
    ledger = revenue.groupBy("revenue_source").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("revenue_dkk").alias("ledger_dkk")
    )
    sources = sell_out_mart.select(
        F.lit("sell_out").alias("revenue_source"), F.col("product_list_price_dkk").alias("amount")
    ).unionByName(invoices_mart.select(F.lit("subscription").alias("revenue_source"), F.col("amount_dkk").alias("amount")))
    src = sources.groupBy("revenue_source").agg(F.count(F.lit(1)).alias("source_rows"), F.sum("amount").alias("source_dkk"))
    names = sell_out_mart.sparkSession.createDataFrame([("sell_out",), ("subscription",)], "revenue_source string")
    out = names.join(ledger, "revenue_source", "left").join(src, "revenue_source", "left")
    return out.select(
        "revenue_source",
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("long").alias("ledger_rows"),
        F.col("ledger_dkk").cast("long").alias("ledger_dkk"),
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("long").alias("source_rows"),
        F.col("source_dkk").cast("long").alias("source_dkk"),
    )


def customer_revenue_monthly(sell_out_mart: DataFrame, latest_invoices: DataFrame) -> DataFrame:
    """Equipment and subscription revenue per customer and month.

    Sales count at list price in their contract month. ``latest_invoices`` holds each valid
    invoice once, with its machine's latest owner, and counts in the month of its UTC
    payment day (NULL when unpaid). ``sell_out_dkk`` and ``subscription_dkk`` are NULL when a
    month has no such amount; ``ledger_rows`` counts sales and invoices."""
    ledger = mart_total_revenue(sell_out_mart, latest_invoices)
    src, amount = F.col("revenue_source"), F.col("revenue_dkk")
    return ledger.groupBy("customer_key", F.trunc("revenue_date", "month").alias("month")).agg(
        F.sum(F.when(src == "sell_out", amount)).alias("sell_out_dkk"),
        F.sum(F.when(src == "subscription", amount)).alias("subscription_dkk"),
        F.sum(amount).alias("revenue_dkk"),
        F.count(F.lit(1)).alias("ledger_rows"),
    )


def subscription_churn_monthly(latest_terms: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Contracts ended up to ``as_of`` per month of their end date and plan, and how many of
    them were cancelled or churned, with the annualised amount those were billed.

    ``latest_terms`` holds the latest version of each contract once, with the amount of its
    first invoice. Open-ended contracts and later ends are left out."""
    ended = latest_terms.where(F.col("end_date") <= date_literal(as_of))
    ended = ended.withColumn("annual", annualise(F.col("plan_amount_dkk"), "billing_cycle").cast("long"))
    lost = F.lower(F.col("status")).isin(*INACTIVE_STATUSES)
    return ended.groupBy(F.trunc("end_date", "month").alias("month"), "plan").agg(
        F.count(F.lit(1)).alias("ended_contracts"),
        F.count_if(lost).alias("churned_contracts"),
        F.sum(F.when(lost, F.col("annual"))).alias("churned_arr_dkk"),
    )


def invoice_payment_delay(latest_invoices: DataFrame) -> DataFrame:
    """Payment behaviour per month of issue and plan, on the latest version of each
    invoice: invoices issued, paid and unpaid, and the average and longest number of
    days from issue to the UTC payment day."""
    days = F.datediff(utc_date("paid_at"), F.col("issue_date"))
    return latest_invoices.groupBy(F.trunc("issue_date", "month").alias("month"), "plan").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("paid_at").alias("paid_invoices"),
        F.count_if(F.col("paid_at").isNull()).alias("unpaid_invoices"),
        F.avg(days).alias("avg_days_to_pay"),
        F.max(days).cast("long").alias("max_days_to_pay"),
    )


def plan_price_changes(plans: DataFrame) -> DataFrame:
    """Changes of the price of a plan and billing cycle within one currency, with the amount
    that was replaced. Versions without an amount are no price, and a version that repeats
    the amount before it is no change.

    The window runs over the plan dimension, one row per price version."""
    w = Window.partitionBy("plan", "billing_cycle", "currency").orderBy(F.col("valid_from").asc_nulls_first(), "amount_dkk")
    priced = plans.where(F.col("amount_dkk").isNotNull())
    ordered = priced.withColumn("previous_amount_dkk", F.lag("amount_dkk").over(w))
    return ordered.where(F.col("previous_amount_dkk") != F.col("amount_dkk")).select(
        "plan", "billing_cycle", "valid_from", "previous_amount_dkk", "amount_dkk", "currency"
    )


def open_invoices_month_end(latest_invoices: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Invoices issued but not yet paid at each month-end up to ``as_of`` (the last
    month closes at ``as_of``), per plan: how many, their amount, and how many were
    past their due date. An invoice is open at ``e`` when it was issued on or before
    ``e`` and is unpaid, or paid (UTC day) after ``e``; void invoices are no debt. Each invoice expands only to the
    month-ends it stays open."""
    cut = date_literal(as_of)
    paid_day = utc_date("paid_at")
    last_open = F.least(F.coalesce(F.date_sub(paid_day, 1), cut), cut)
    ends = month_ends_in(F.col("issue_date"), last_open, cap=cut)
    owed = F.coalesce(F.lower(F.trim("status")) != "void", F.lit(True))
    exploded = latest_invoices.where(F.col("issue_date").isNotNull() & owed).select(
        "plan", "amount_dkk", "due_date", F.explode(ends).alias("month_end")
    )
    return exploded.groupBy("month_end", "plan").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        F.sum("amount_dkk").alias("open_amount_dkk"),
        F.count_if(F.col("due_date") < F.col("month_end")).alias("overdue_invoices"),
    )
