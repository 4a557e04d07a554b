"""Operational analytics over the warehouse: ownership fan-out, orphans, network
changes, telemetry delay and usage, and subscription lifecycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.dates import utc_month
from cadence.operators.top import keep_first

#: Arrival delay, in seconds, above which a telemetry event counts as late.
LATE_AFTER_SECONDS = 3600

#: Relative standard deviation asked of the distinct-machine sketch.
ACTIVE_MACHINES_RSD = 0.01


def vin_multi_owner(bridge: DataFrame, fact_invoice: DataFrame) -> DataFrame:
    """Machines with several bridge rows, their distinct owners, and the valid invoices
    and money that attribution by VIN duplicates."""
    multi = (
        bridge.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.count(F.lit(1)).alias("bridge_rows"), F.count_distinct("customer_key").alias("owners"))
        .where(F.col("bridge_rows") >= 2)
    )
    inv = (
        fact_invoice.where(F.col("valid_subscription_invoice") & F.col("vin").isNotNull())
        .groupBy(F.col("vin").alias("__v"))
        .agg(F.count(F.lit(1)).alias("valid_invoices"), F.sum("amount_dkk").alias("__amount"))
    )
    joined = multi.join(inv, multi["vin"] == F.col("__v"), "left")
    return joined.select(
        "vin",
        "bridge_rows",
        F.col("owners").cast("long"),
        F.coalesce(F.col("valid_invoices"), F.lit(0)).cast("long").alias("valid_invoices"),
        ((F.col("bridge_rows") - 1) * F.coalesce(F.col("__amount"), F.lit(0))).cast("long").alias("duplicated_dkk"),
    )


def invoice_orphans(invoices: DataFrame, terms: DataFrame) -> DataFrame:
    """Invoices whose subscription id is NULL or unknown to the contract table."""
    known = terms.select(F.col("subscription_id").alias("__sid")).where(F.col("__sid").isNotNull()).distinct()
    orphans = invoices.join(known, invoices["subscription_id"] == F.col("__sid"), "left_anti")
    return orphans.select("invoice_id", "subscription_id", "amount_dkk", "valid_subscription_invoice", "_month")


def distributor_snapshot_changes(distributors: DataFrame) -> DataFrame:
    """Dealers joining and leaving between consecutive snapshot months.

    Presence is the distinct (month, id) set; each month is paired with the previous
    month present in the table, and the two directions are anti joins on
    (month, id), so no month's dealer list is gathered in one place."""
    present = distributors.where(F.col("dealer_id").isNotNull()).select(
        F.col("_snapshot_month").alias("m"), F.col("dealer_id").alias("id")
    ).distinct()
    months = present.select("m").distinct()
    pairs = months.select("m", F.lag("m").over(Window.orderBy("m")).alias("p")).where(F.col("p").isNotNull())
    cur = present.join(pairs, "m")
    prev = present.withColumnRenamed("m", "p").join(pairs, "p")
    check = present.select(F.col("m").alias("__m"), F.col("id").alias("__id"))
    joined = cur.join(check, (F.col("p") == F.col("__m")) & (F.col("id") == F.col("__id")), "left_anti").select(
        F.col("m").alias("snapshot_month"), F.lit("joined").alias("change"), F.col("id").alias("distributor_id")
    )
    left = prev.join(check, (F.col("m") == F.col("__m")) & (F.col("id") == F.col("__id")), "left_anti").select(
        F.col("m").alias("snapshot_month"), F.lit("left").alias("change"), F.col("id").alias("distributor_id")
    )
    return joined.unionByName(left)


def arrival_delay_seconds(received: str = "received_at_utc", event: str = "event_time"):
    """Whole seconds between event and arrival, rounded toward negative infinity."""
    micros = F.unix_micros(F.col(received)) - F.unix_micros(F.col(event))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def late_telemetry(telemetry: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival day: events, late arrivals, arrivals before the event time, and the
    greatest delay."""
    delay = arrival_delay_seconds()
    return telemetry.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > late_after_seconds).alias("late_events"),
        F.count_if(delay < 0).alias("early_events"),
        F.max(delay).alias("max_delay_seconds"),
    )


def machine_usage_monthly(telemetry: DataFrame) -> DataFrame:
    """Per machine and UTC month of the event: events, completed jobs, job minutes
    (payload durations that are plain digits) and distinct sessions."""
    d = F.col("payload_duration_min")
    minutes = F.when(d.rlike("^[0-9]+$"), d.try_cast("long"))
    return telemetry.groupBy("vin", utc_month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "job_completed").alias("completed_jobs"),
        F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("duration_min"),
        F.count_distinct("session_id").alias("sessions"),
    )


def telemetry_by_customer_month(telemetry_mart: DataFrame) -> DataFrame:
    """Telemetry events and distinct machines per customer, distributor and month."""
    return telemetry_mart.groupBy(
        "customer_key", "distributor_id", F.trunc("event_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("vin").alias("machines"))


def daily_active_machines_approx(telemetry: DataFrame, rsd: float = ACTIVE_MACHINES_RSD) -> DataFrame:
    """Estimated distinct machines per event date (HyperLogLog++ sketch, merged
    across partitions, so a chatty machine costs nothing extra)."""
    return (
        telemetry.where(F.col("vin").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("vin", rsd).cast("double").alias("active_machines"))
    )


def subscription_lifecycle(events: DataFrame) -> DataFrame:
    """One row per subscription: creation, renewals, plan changes, cancellation and
    last activity from its billing events."""
    t, at, eid = F.col("event_type"), F.col("occurred_at"), F.col("event_id")
    return (
        events.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.min(F.when(t == "subscription_created", at)).alias("created_at"),
            F.count_distinct(F.when(t == "subscription_renewed", eid)).alias("renewals"),
            F.count_distinct(F.when(t == "plan_changed", eid)).alias("plan_changes"),
            F.min(F.when(t == "subscription_cancelled", at)).alias("cancelled_at"),
            F.max(at).alias("last_event_at"),
            F.count_distinct(eid).alias("events"),
        )
    )


def dedup_telemetry_events(telemetry: DataFrame) -> DataFrame:
    """One row per event id: its first arrival (then earliest event time, then least
    payload; remaining ties by the other columns), dropping redeliveries and exact
    repeats."""
    first = ["received_at_utc", "event_time", "payload_raw"]
    rest = [c for c in telemetry.columns if c not in first and c != "event_id"]
    return keep_first(
        telemetry.where(F.col("event_id").isNotNull()),
        ["event_id"],
        [F.col(c).asc_nulls_last() for c in [*first, *rest]],
    )
