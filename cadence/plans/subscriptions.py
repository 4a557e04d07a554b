"""Subscriptions over time: billing gaps, unpaid use, movements of recurring revenue, retention
and what preceded an end.

Intervals of one contract or machine are never joined with each other or with days. Each
interval adds 1 on its first day and takes 1 off on the day after its last; the changes are
summed per day before they are dealt by contract or machine, and a running sum over these days
tells how many intervals cover them. So a contract with a million repeated invoices, or a
machine with a tenth of all telemetry, is a row per day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.dates import utc_date
from cadence.functions.text import trim_ws
from cadence.operators.calendar import month_ends_in
from cadence.operators.shape import flag_rules
from cadence.plans.analytics import dedup_telemetry_events, subscription_lifecycle
from cadence.plans.gold import PLAN_HISTORY_END
from cadence.plans.incremental import INVOICE_VERSION_ORDER
from cadence.plans.marts import mrr_units
from cadence.plans.silver import invoice_rules


def latest_contracts(terms: DataFrame) -> DataFrame:
    """The latest version of each subscription: ``subscription_id, start_date, end_date, plan, vin``.

    The latest has the greatest month, then update, creation and start (NULL lowest), end (NULL
    greatest), plan and vin. Rows without a subscription id are left out."""
    order = F.struct("month", "updated_at", "created_at", "start_date", F.col("end_date").isNull().alias("open"), "end_date", "plan", "vin")
    latest = terms.where("subscription_id is not null").groupBy("subscription_id").agg(F.max(order).alias("v"))
    return latest.select("subscription_id", "v.start_date", "v.end_date", "v.plan", "v.vin")


def is_void(status: str = "status") -> Column:
    """Whether an invoice was withdrawn; a missing status is not void."""
    return F.coalesce(F.lower(trim_ws(status)) == "void", F.lit(False))


def _changes(first: Column, last: Column | None, name: str) -> Column:
    """Array of the days on which an interval starts and no longer holds, with the change of the
    count ``name``. An interval that ends before it starts, or has no start, has no changes; one
    without an end never stops."""
    change = lambda day, by: F.struct(day.alias("day"), F.lit(by).cast("long").alias(name))
    after = F.date_add(last, 1)
    changes = F.when(last.isNull(), F.array(change(first, 1))).when(first <= last, F.array(change(first, 1), change(after, -1)))
    return F.coalesce(F.when(first.isNotNull(), changes), F.array().cast(f"array<struct<day:date,{name}:bigint>>"))


def _per_day(parts: list[DataFrame], key: str, sums: list[str], latest: list[str] = ()) -> DataFrame:
    """One row per key and day from several sources, with missing counts as 0."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    add = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]
    return rows.groupBy(key, "day").agg(*add, *[F.max(c).alias(c) for c in latest])


def billing_audit(terms: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Days of each contract that no invoice, or more than one, bills, and days billed outside it.

    ``invoices`` are the latest versions; void ones do not count. All days are cut at ``as_of``,
    where an open contract ends. A contract without invoices stays, with all its days unbilled."""
    cut = F.lit(as_of)
    contracts = latest_contracts(terms)
    until = lambda end: F.least(end, cut)
    billed = invoices.where(F.col("subscription_id").isNotNull() & ~is_void())
    bound = F.col("period_end").isNotNull()
    parts = [
        contracts.select("subscription_id", F.lit(1).alias("contracts")),
        contracts.select("subscription_id", F.inline(_changes(F.col("start_date"), until(F.coalesce("end_date", cut)), "running"))),
        billed.select("subscription_id", F.lit(1).alias("invoices")),
        billed.where(bound).select("subscription_id", F.inline(_changes(F.col("period_start"), until(F.col("period_end")), "covers"))),
    ]
    parts = [p if "day" in p.columns else p.withColumn("day", F.lit(None).cast("date")) for p in parts]
    days = _per_day(parts, "subscription_id", ["contracts", "running", "invoices", "covers"])
    by_day = Window.partitionBy("subscription_id").orderBy("day")
    spans = days.select(
        "subscription_id", "contracts", "invoices",
        F.coalesce(F.datediff(F.lead("day").over(by_day), "day"), F.lit(0)).alias("days"),
        (F.sum("running").over(by_day) > 0).alias("running"), F.sum("covers").over(by_day).alias("covers"),
    )
    total = lambda condition, name: F.sum(F.when(condition, F.col("days")).otherwise(0)).alias(name)
    running, covers = F.col("running"), F.col("covers")
    return spans.groupBy("subscription_id").agg(
        F.sum("contracts").alias("contracts"),
        F.sum("invoices").alias("invoices"),
        total(running, "contract_days"),
        total(running & (covers == 0), "unbilled_days"),
        total(running & (covers > 1), "repeated_days"),
        total(~running & (covers > 0), "outside_days"),
    ).where("contracts > 0").drop("contracts")


def uncovered_usage(telemetry: DataFrame, terms: DataFrame) -> DataFrame:
    """Machines used on days that no contract covers, with these days and events.

    Redelivered telemetry counts once. ``lapsed_on`` is the last contract end before the last
    uncovered day."""
    used = dedup_telemetry_events(telemetry).where("vin is not null and event_time is not null")
    contracts = latest_contracts(terms).where("vin is not null")
    parts = [
        used.select("vin", utc_date("event_time").alias("day"), F.lit(1).alias("events")),
        contracts.select("vin", F.lit(None).cast("date").alias("day"), F.lit(1).alias("contracts")),
        contracts.select("vin", F.inline(_changes(F.col("start_date"), F.col("end_date"), "running"))),
        contracts.where("end_date is not null").select("vin", F.date_add("end_date", 1).alias("day"), F.col("end_date").alias("lapsed_on")),
    ]
    days = _per_day(parts, "vin", ["events", "contracts", "running"], ["lapsed_on"])
    by_day = Window.partitionBy("vin").orderBy("day")
    days = days.withColumns({"running": F.sum("running").over(by_day), "lapsed_on": F.max("lapsed_on").over(by_day)})
    open_day = (F.col("events") > 0) & (F.col("running") == 0)
    found = days.groupBy("vin").agg(
        F.sum("contracts").alias("contracts"),
        F.count_if(F.col("events") > 0).alias("usage_days"),
        F.count_if(open_day).alias("uncovered_days"),
        F.sum(F.when(open_day, F.col("events"))).alias("uncovered_events"),
        F.min(F.when(open_day, F.col("day"))).alias("first_uncovered"),
        F.max(F.when(open_day, F.col("day"))).alias("last_uncovered"),
        F.max(F.when(open_day, F.col("lapsed_on"))).alias("lapsed_on"),
    )
    return found.where("uncovered_days > 0")


def mrr_movements(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Changes of recurring revenue between month-ends up to ``as_of``, by what happened to each
    subscription: ``new``, ``returned``, ``expansion``, ``contraction`` or ``lost``.

    ``invoices`` are the latest versions; those that fail the invoice checks are left out. An
    invoice counts at the month-ends within its period. Amounts are summed in twelfths, which are whole, so rounding
    is never a change."""
    ends = month_ends_in(F.col("period_start"), F.least("period_end", F.lit(as_of)))
    rows = flag_rules(invoices, invoice_rules(), "valid").where("valid and subscription_id is not null and period_end is not null")
    levels = rows.select("subscription_id", F.explode(ends).alias("e"), mrr_units(F.col("amount_dkk"), F.col("billing_cycle")).alias("units"))
    levels = levels.groupBy("subscription_id", "e").agg(F.sum("units").alias("units")).where("units <> 0")

    by_month = Window.partitionBy("subscription_id").orderBy("e")
    following = F.last_day(F.date_add("e", 1))
    known = levels.select("e", "units", F.lag("e").over(by_month).alias("before"), F.lag("units").over(by_month).alias("had"), F.lead("e").over(by_month).alias("later"), following.alias("following"))
    unbroken = F.last_day(F.date_add("before", 1)) == F.col("e")
    had = F.when(unbroken, F.col("had")).otherwise(0)
    kind = F.when(F.col("before").isNull(), "new").when(~unbroken, "returned").when(F.col("units") > F.col("had"), "expansion").when(F.col("units") < F.col("had"), "contraction")
    stops = (F.col("later").isNull() | (F.col("later") > F.col("following"))) & (F.col("following") <= F.lit(as_of))
    moved = F.array(
        F.struct(F.col("e").alias("month_end"), kind.alias("movement"), (F.col("units") - had).alias("change")),
        F.struct(F.col("following").alias("month_end"), F.when(stops, "lost").alias("movement"), (-F.col("units")).alias("change")),
    )
    moves = known.select(F.inline(moved)).where("movement is not null")
    return moves.groupBy("month_end", "movement").agg(F.count(F.lit(1)).alias("subscriptions"), (F.sum("change") / 12).alias("change_dkk"))


def open_invoices_as_known(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid invoices at each month-end up to ``as_of`` per plan, as they were known on that day.

    ``invoices`` holds every version as filed. A version is known from the end of the month in
    which it was both filed and last updated, and counts until a later one replaces it."""
    filed = F.greatest(F.to_date(F.concat("month", F.lit("-01"))), utc_date("updated_at"))
    rest = [c for c in invoices.columns if c != "invoice_id" and c not in INVOICE_VERSION_ORDER]
    versions = invoices.where("invoice_id is not null").groupBy("invoice_id", F.last_day(filed).alias("known_on"))
    versions = versions.agg(F.max(F.struct(*INVOICE_VERSION_ORDER, *rest)).alias("v"))
    by_day = Window.partitionBy("invoice_id").orderBy("known_on")
    known = versions.select(F.max("v").over(by_day).alias("v"), "known_on", F.lead("known_on").over(by_day).alias("replaced_on"))
    known = known.select("v.*", "known_on", "replaced_on").where(~is_void())
    until = F.least(F.date_sub("replaced_on", 1), F.date_sub(utc_date("paid_at"), 1), F.lit(as_of))
    since = F.when(F.col("issue_date").isNotNull(), F.greatest("known_on", "issue_date"))
    still_open = known.select("plan", "amount_dkk", "due_date", F.explode(month_ends_in(since, until)).alias("month_end"))
    return still_open.groupBy("month_end", "plan").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        F.coalesce(F.sum("amount_dkk"), F.lit(0)).alias("open_dkk"),
        F.count_if(F.col("due_date") < F.col("month_end")).alias("past_due_invoices"),
    )


def cohort_retention(terms: DataFrame, as_of: dt.date) -> DataFrame:
    """How many subscriptions of each start month and plan still run at each later month-end, up
    to the month of ``as_of``, also when none is left."""
    started = latest_contracts(terms).where(F.col("start_date") <= F.lit(as_of))
    cohort = F.trunc("start_date", "month")
    months = lambda later: F.months_between(F.trunc(later, "month"), cohort).cast("int")
    # Months after which a subscription no longer runs on the last day.
    gone = F.greatest(months("end_date") + F.when(F.col("end_date") < F.last_day("end_date"), 0).otherwise(1), F.lit(0))
    counts = started.select(cohort.alias("cohort_month"), "plan", F.when(F.col("end_date").isNotNull(), gone).alias("gone"))
    counts = counts.groupBy("cohort_month", "plan", "gone").agg(F.count(F.lit(1)).alias("n"))
    last = F.months_between(F.trunc(F.lit(as_of), "month"), "cohort_month").cast("int")
    entries = counts.groupBy("cohort_month", "plan").agg(F.sum("n").alias("started"))
    grid = entries.select("cohort_month", "plan", "started", F.explode(F.sequence(F.lit(0), last)).alias("months_since_start"), F.lit(0).alias("ended"))
    ends = counts.where(F.col("gone") <= last).select("cohort_month", "plan", F.lit(0).alias("started"), F.col("gone").alias("months_since_start"), F.col("n").alias("ended"))
    steps = grid.unionByName(ends).groupBy("cohort_month", "plan", "months_since_start").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("cohort_month", "plan").orderBy("months_since_start")
    active = F.col("started") - F.sum("ended").over(so_far)
    steps = steps.select("cohort_month", "plan", "months_since_start", "started", active.alias("active"))
    return steps.withColumn("retained", F.col("active") / F.col("started"))


def churn_attribution(terms: DataFrame, events: DataFrame, invoices: DataFrame, telemetry: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per subscription that ended before ``as_of``, with what preceded its end.

    ``invoices`` are the latest versions. ``usage_days_90`` are the days on which the machine was
    used among the 90 that end with the contract."""
    contracts = latest_contracts(terms)
    ended = contracts.where((F.col("start_date") <= F.col("end_date")) & (F.col("end_date") < F.lit(as_of)))
    ended = ended.withColumnRenamed("end_date", "ended_on")

    # Machines on the days that matter: contracts change, the machine is used, a contract ended.
    machines = contracts.where("vin is not null")
    parts = [
        machines.select("vin", F.inline(_changes(F.col("start_date"), F.col("end_date"), "running"))),
        telemetry.where("vin is not null and event_time is not null").select("vin", utc_date("event_time").alias("day"), F.lit(1).alias("used")),
        ended.where("vin is not null").select("vin", F.col("ended_on").alias("day"), F.lit(1).alias("ends")),
    ]
    days = _per_day(parts, "vin", ["running", "ends"], ["used"])
    by_day = Window.partitionBy("vin").orderBy("day")
    number = F.unix_date("day")
    last_90 = Window.partitionBy("vin").orderBy(number).rangeBetween(-89, 0)
    next_day = Window.partitionBy("vin").orderBy(number).rangeBetween(Window.unboundedPreceding, 1)
    machine_days = days.select(
        "vin", F.col("day").alias("ended_on"), "ends",
        (F.sum("running").over(next_day) > 0).alias("replaced"),
        F.max(F.when(F.col("used") > 0, F.col("day"))).over(by_day).alias("last_used"),
        F.coalesce(F.sum("used").over(last_90), F.lit(0)).alias("usage_days_90"),
    ).where("ends > 0").drop("ends")

    late = invoices.where(~is_void()).join(ended.select("subscription_id", "ended_on"), "subscription_id")
    unpaid = F.col("paid_at").isNull() | (utc_date("paid_at") > F.col("ended_on"))
    late = late.where((F.col("due_date") < F.col("ended_on")) & unpaid).groupBy("subscription_id").agg(F.count(F.lit(1)).alias("overdue_invoices"))
    life = subscription_lifecycle(events).select("subscription_id", "cancelled_at", "renewals", "plan_changes")

    found = ended.join(life, "subscription_id", "left").join(late, "subscription_id", "left").join(machine_days, ["vin", "ended_on"], "left")
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return found.select(
        "subscription_id", "vin", "plan", "ended_on",
        (F.datediff("ended_on", "start_date") + 1).alias("lifetime_days"),
        F.coalesce("replaced", F.lit(False)).alias("replaced"),
        "cancelled_at", none("renewals"), none("plan_changes"), none("overdue_invoices"), "last_used", none("usage_days_90"),
    )


def deferred_revenue(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Per plan and month up to ``as_of``: money received, money earned day by day over the
    invoices' periods, and the balances at the month's end: received but not yet earned
    (``deferred_dkk``), and earned but not yet received (``accrued_dkk``).

    ``invoices`` are the latest versions; void ones and those that fail the invoice checks are
    left out. Each invoice changes the balances in the months of its period and in that of its
    payment; the balances are running sums of these changes, one row per plan and month."""
    rows = flag_rules(invoices, invoice_rules(), "valid").where("valid and amount_dkk is not null and period_start is not null and period_end is not null")
    first, last, amount = F.col("period_start"), F.col("period_end"), F.col("amount_dkk")
    paid = F.last_day(utc_date("paid_at"))
    until = lambda day: F.greatest(F.datediff(F.least(last, day), first) + 1, F.lit(0)) * amount / (F.datediff(last, first) + 1)
    month = F.col("month_end")
    before = F.date_sub(F.trunc(month, "month"), 1)
    change = lambda received, earned, deferred, accrued: [
        received.cast("long").alias("received"), earned.alias("earned"), deferred.alias("deferred"), accrued.alias("accrued")
    ]
    none, part = F.lit(0.0), until(month) - until(before)
    rows = rows.where(~is_void()).select("plan", "period_start", "period_end", "amount_dkk", paid.alias("paid"))
    months = rows.withColumn("month_end", F.explode(F.transform(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")), F.last_day)))
    earned = months.select("plan", "month_end", *change(F.lit(0), part, F.when(month > F.col("paid"), -part).otherwise(none), F.when(F.col("paid").isNull() | (month < F.col("paid")), part).otherwise(none)))
    received = rows.where("paid is not null").withColumn("month_end", F.col("paid"))
    received = received.select("plan", "month_end", *change(amount, none, amount - until(month), -until(before)))
    sums = earned.unionByName(received).groupBy("plan", "month_end").agg(*[F.sum(c).alias(c) for c in ("received", "earned", "deferred", "accrued")])
    # Every plan has a row for each month from its first on.
    close = F.trunc(F.lit(as_of), "month")
    starts = sums.groupBy("plan").agg(F.trunc(F.min("month_end"), "month").alias("start")).where(F.col("start") <= close)
    every = starts.select("plan", F.explode(F.transform(F.sequence("start", close, F.expr("INTERVAL 1 MONTH")), F.last_day)).alias("month_end"), *change(F.lit(0), none, none, none))
    sums = sums.unionByName(every).where(month <= F.last_day(F.lit(as_of))).groupBy("plan", "month_end").agg(*[F.sum(c).alias(c) for c in ("received", "earned", "deferred", "accrued")])
    so_far = Window.partitionBy("plan").orderBy("month_end")
    money = lambda value, name: (F.round(value, 2) + 0.0).alias(name)
    return sums.select(
        "month_end", "plan", F.col("received").alias("received_dkk"), money(F.col("earned"), "earned_dkk"),
        money(F.sum("deferred").over(so_far), "deferred_dkk"), money(F.sum("accrued").over(so_far), "accrued_dkk"),
    )


def machine_ownership(sell_out: DataFrame, invoices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Who owned each machine when, with the subscription money and the days of use of that time.

    ``sell_out`` are the cleaned orders, ``invoices`` the latest versions; those that fail the
    invoice checks are left out. An ownership is an unbroken run of a machine's sales to one
    customer; of several sales on a day the last by order counts."""
    sold = sell_out.where("vin is not null and contract_date is not null").groupBy("vin", F.col("contract_date").alias("day"))
    sold = sold.agg(F.max(F.struct("order_id", F.col("customer_customer_external_id").alias("customer_id"))).alias("s"))
    by_day = Window.partitionBy("vin").orderBy("day")
    changed = F.row_number().over(by_day) == 1
    changed = changed | ~F.lag("s.customer_id").over(by_day).eqNullSafe(F.col("s.customer_id"))
    owners = sold.select("vin", "day", F.col("s.customer_id").alias("customer_id"), changed.alias("changed")).where("changed")
    owners = owners.select("vin", "customer_id", F.col("day").alias("owned_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("owned_to"))

    paid = flag_rules(invoices, invoice_rules(), "valid").where("valid and vin is not null and paid_at is not null")
    parts = [
        owners.select("vin", F.col("owned_from").alias("day"), F.col("owned_from").alias("owned")),
        paid.select("vin", utc_date("paid_at").alias("day"), F.col("amount_dkk").alias("paid")),
        telemetry.where("vin is not null and event_time is not null").select("vin", utc_date("event_time").alias("day"), F.lit(1).alias("used")),
    ]
    days = _per_day(parts, "vin", ["paid"], ["owned", "used"])
    days = days.withColumn("owned_from", F.max("owned").over(by_day)).where("owned_from is not null")
    totals = days.groupBy("vin", "owned_from").agg(F.sum("paid").alias("paid_dkk"), F.count("used").alias("usage_days"))
    return owners.join(totals, ["vin", "owned_from"]).select(
        "vin", "customer_id", "owned_from", F.coalesce("owned_to", F.lit(PLAN_HISTORY_END)).alias("owned_to"), "paid_dkk", "usage_days"
    )
