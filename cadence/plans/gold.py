"""Gold layer: dimensions and facts with hashed surrogate keys.

"Drops audit" removes the two load stamps and ``_source``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.cycles import PLAN_CYCLE_MONTHS, cycle_months
from cadence.functions.keys import surrogate_key
from cadence.functions.text import trim_ws
from cadence.operators.top import latest_snapshot

AUDIT = ("bronze_loaded_at_utc", "loaded_at_utc", "_loaded_at_utc", "_source")

#: Open ends given to the first and last version of a plan's price history.
PLAN_HISTORY_START = dt.date(2020, 1, 1)
PLAN_HISTORY_END = dt.date(2099, 12, 31)


def _drop_audit(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in AUDIT if c in df.columns])


def dim_subscription_terms(terms: DataFrame) -> DataFrame:
    """Contracts keyed by ``subscription_key = sk(subscription_id)``; versions and
    repeats are kept."""
    return _drop_audit(terms).withColumn("subscription_key", surrogate_key("subscription_id"))


def dim_distributor(distributors: DataFrame) -> DataFrame:
    """Distributors of the latest snapshot month of the whole table.

    Dealers missing from that month drop out; ``is_deleted`` is not applied.
    """
    latest = latest_snapshot(distributors, "_snapshot_month")
    return latest.select(
        F.col("dealer_id").alias("distributor_id"),
        F.col("name").alias("distributor_name"),
        "created_at",
        "partner_since",
        "updated_at",
        F.col("status").alias("distributor_status"),
        "region",
        "country",
        F.col("_snapshot_month").alias("snapshot_month"),
        "sf_account_id",
        "vat_number",
        "partner_tier",
        "currency",
        "is_deleted",
        "primary_contact_name",
        "primary_contact_email",
        "primary_contact_phone",
        "billing_address_line1",
        "billing_address_city",
        "billing_address_postal_code",
        "billing_address_country_code",
    )


def primary_distributors(sell_out: DataFrame) -> DataFrame:
    """Per customer (all NULL customer ids form one customer): the dealer with the
    most orders, ties to the latest contract date, then the greatest dealer id.

    Two aggregations (per customer and dealer, then per customer), both with
    map-side partial aggregation, so a hot customer never gathers its orders in one
    task.
    """
    per_dealer = sell_out.groupBy("customer_customer_external_id", "dealer_dealer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("contract_date").alias("last_contract")
    )
    best = per_dealer.groupBy("customer_customer_external_id").agg(
        F.max(F.struct("orders", "last_contract", "dealer_dealer_id")).alias("best")
    )
    return best.select("customer_customer_external_id", F.col("best.dealer_dealer_id").alias("distributor_id"))


def position_in_group(
    df: DataFrame, group: list[str], date_col: str, tie_col: str, out: str = "position"
) -> DataFrame:
    """Number each row from 1 within its group, by ``date_col`` then ``tie_col``
    ascending (NULLs first); NULL group values form one group.

    A plain ``row_number`` over the group would send every row of a hot group (a
    customer buying a third of all machines, or all orders without a customer) to one
    task. Instead, rows are counted per (group, day) with partial aggregation, a
    running sum over those per-day counts gives each day's offset (the window sees at
    most one row per day), and ``row_number`` only runs within one group-day.
    """
    per_day = df.groupBy(*group, date_col).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(
        Window.partitionBy(*group).orderBy(F.col(date_col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_day.select(
        *[F.col(c).alias(f"__o_{c}") for c in [*group, date_col]],
        F.coalesce(before, F.lit(0)).alias("__before"),
    )
    within = df.withColumn(
        "__rn",
        F.row_number().over(Window.partitionBy(*group, date_col).orderBy(F.col(tie_col).asc_nulls_first())),
    )
    cond = None
    for c in [*group, date_col]:
        term = within[c].eqNullSafe(F.col(f"__o_{c}"))
        cond = term if cond is None else cond & term
    joined = within.join(offsets, cond, "inner")
    return joined.withColumn(out, (F.col("__before") + F.col("__rn")).cast("int")).drop(
        "__rn", "__before", *[f"__o_{c}" for c in [*group, date_col]]
    )


FACT_SELL_OUT_COLUMNS = (
    "order_key", "distributor_number", "order_id", "order_type", "vin", "contract_date", "activate_date",
    "occurred_at", "_month", "raw_notes", "raw_discount_pct", "raw_dealer_payload_version", "raw_source_system",
    "customer_contact_phone", "customer_contact_email", "customer_country_code", "customer_customer_name",
    "customer_vat", "customer_customer_external_id", "dealer_country", "dealer_onboard_date", "dealer_dealer_name",
    "dealer_region", "product_list_price_dkk", "product_currency", "product_product_type", "distributor_id",
)


def credited_sell_out(sell_out: DataFrame) -> DataFrame:
    """Orders with ``order_key``, each credited to its customer's primary distributor
    (``distributor_id``); the selling dealer's id is kept for numbering."""
    primary = primary_distributors(sell_out)
    joined = sell_out.join(
        primary.withColumnRenamed("customer_customer_external_id", "__cust"),
        sell_out["customer_customer_external_id"].eqNullSafe(F.col("__cust")),
        "left",
    )
    return joined.drop("__cust").withColumn("order_key", surrogate_key("order_id"))


def fact_sell_out(sell_out: DataFrame) -> DataFrame:
    """Orders with ``order_key``, their position per (customer, dealer) and every
    order credited to the customer's primary distributor.

    Models that do not need the position (customers, products, the sell-out mart)
    build on :func:`credited_sell_out` instead, so they skip the numbering."""
    numbered = position_in_group(
        credited_sell_out(sell_out),
        ["customer_customer_external_id", "dealer_dealer_id"],
        "contract_date",
        "order_id",
        "distributor_number",
    )
    return numbered.select(*FACT_SELL_OUT_COLUMNS)


_CUSTOMER_ATTRS = ("customer_name", "contact_phone", "contact_email", "customer_vat")


def dim_customer(fact: DataFrame, distributors: DataFrame, *, backfill: bool = False) -> DataFrame:
    """One row per non-NULL customer id (per matching distributor row).

    By default every attribute comes from the customer's rows on their latest
    contract date, the greatest non-NULL value there, and is NULL when no row of that
    date has one. With ``backfill`` each attribute comes from the latest date on which
    it is non-NULL. Region and country come from the primary distributor in
    ``distributors`` (NULL when it is absent from the latest snapshot).
    """
    rows = fact.where(F.col("customer_customer_external_id").isNotNull()).select(
        F.col("customer_customer_external_id").alias("customer_external_id"),
        "contract_date",
        "distributor_id",
        F.upper(trim_ws("customer_customer_name")).alias("customer_name"),
        F.col("customer_contact_phone").alias("contact_phone"),
        trim_ws("customer_contact_email").alias("contact_email"),
        F.col("customer_vat").alias("customer_vat"),
    )
    per_day = rows.groupBy("customer_external_id", "contract_date").agg(
        F.max("distributor_id").alias("distributor_id"), *[F.max(a).alias(a) for a in _CUSTOMER_ATTRS]
    )
    if backfill:
        picked = per_day.groupBy("customer_external_id").agg(
            F.max("distributor_id").alias("distributor_id"),
            *[
                F.max(F.when(F.col(a).isNotNull(), F.struct(F.col("contract_date"), F.col(a).alias("v")))).alias(a)
                for a in _CUSTOMER_ATTRS
            ],
        )
        base = picked.select(
            "customer_external_id", "distributor_id", *[F.col(f"{a}.v").alias(a) for a in _CUSTOMER_ATTRS]
        )
    else:
        picked = per_day.groupBy("customer_external_id").agg(
            F.max("distributor_id").alias("distributor_id"),
            F.max(F.struct("contract_date", *_CUSTOMER_ATTRS)).alias("latest"),
        )
        base = picked.select(
            "customer_external_id", "distributor_id", *[F.col(f"latest.{a}").alias(a) for a in _CUSTOMER_ATTRS]
        )
    dist = distributors.select(
        F.col("distributor_id").alias("__did"), F.col("distributor_id").alias("__dim_did"), "region", "country"
    )
    joined = base.join(dist, base["distributor_id"] == F.col("__did"), "left")
    return joined.select(
        surrogate_key("customer_external_id").alias("customer_key"),
        "customer_external_id",
        *_CUSTOMER_ATTRS,
        F.col("__dim_did").alias("distributor_id"),
        "region",
        "country",
    )


def dim_product_type(fact: DataFrame) -> DataFrame:
    """Distinct (type, list price, currency) sold, keyed by type and price only."""
    distinct = fact.select(
        F.col("product_product_type").alias("product_type"),
        F.col("product_list_price_dkk").alias("list_price_dkk"),
        F.col("product_currency").alias("currency"),
    ).distinct()
    return distinct.select(
        surrogate_key("product_type", "list_price_dkk").alias("product_type_key"),
        "product_type",
        "list_price_dkk",
        "currency",
    )


def dim_vin(sell_out: DataFrame) -> DataFrame:
    """Distinct machine ids sold, NULL included once when any order lacks one."""
    return sell_out.select("vin").distinct()


def fact_invoice(invoices: DataFrame, terms: DataFrame) -> DataFrame:
    """Invoices keyed by ``invoice_key`` with the contract's key in place of its id.

    A left join on ``subscription_id``: orphans and NULL ids get a NULL key, and an
    invoice whose subscription has k contract rows appears k times. Invalid invoices
    are kept.
    """
    t = terms.select(F.col("subscription_id").alias("__sid"), "subscription_key")
    joined = invoices.join(t, invoices["subscription_id"] == F.col("__sid"), "left")
    return joined.select(
        surrogate_key("invoice_id").alias("invoice_key"),
        "invoice_id", "subscription_key", "vin", "plan", "billing_cycle", "amount_dkk", "currency", "status",
        "period_start", "period_end", "issue_date", "due_date", "paid_at", "created_at", "updated_at",
        "source_system", "_month", "amount_check", "period_check", "valid_subscription_invoice",
    )


def fact_subscription_events(events: DataFrame, terms: DataFrame) -> DataFrame:
    """Billing events keyed by ``subscription_event_key`` with the contract's key."""
    t = terms.select(F.col("subscription_id").alias("__sid"), "subscription_key")
    joined = events.join(t, events["subscription_id"] == F.col("__sid"), "left")
    return joined.select(
        surrogate_key("event_id").alias("subscription_event_key"),
        F.col("event_id").alias("subscription_event_id"),
        "subscription_key", "vin", "event_type", "occurred_at", "effective_at", "source_system", "_month",
        "attributes_billing_cycle", "attributes_plan",
    )


def dim_subscription_plan(
    fact: DataFrame,
    *,
    history_start: dt.date = PLAN_HISTORY_START,
    history_end: dt.date = PLAN_HISTORY_END,
    cycle_table: Mapping[str, int] = PLAN_CYCLE_MONTHS,
) -> DataFrame:
    """Price history of each (plan, billing cycle) inferred from valid invoices.

    One version per (plan, cycle, amount, currency): from the first month it was
    invoiced to the end of the last. Ordered within (plan, cycle) by first month,
    amount and currency, the first version is opened back to ``history_start`` and
    the last forward to ``history_end``. Versions may overlap or leave gaps (a price
    going A, B, A gives two versions, B the open-ended one).
    """
    versions = (
        fact.where(F.col("valid_subscription_invoice"))
        .groupBy("plan", "billing_cycle", "amount_dkk", "currency")
        .agg(F.min("_month").alias("first"), F.last_day(F.max("_month")).alias("last"))
    )
    w = Window.partitionBy("plan", "billing_cycle").orderBy(
        F.col("first").asc_nulls_first(), F.col("amount_dkk").asc_nulls_first(), F.col("currency").asc_nulls_first()
    )
    ranked = versions.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy("plan", "billing_cycle")).alias("__n"),
    )
    valid_from = F.when(F.col("__rn") == 1, F.lit(history_start)).otherwise(F.col("first"))
    valid_to = F.when(F.col("__rn") == F.col("__n"), F.lit(history_end)).otherwise(F.col("last"))
    shaped = ranked.select("plan", "billing_cycle", "amount_dkk", "currency", valid_from.alias("valid_from"), valid_to.alias("valid_to"))
    return shaped.select(
        surrogate_key("plan", "billing_cycle", "valid_from", "amount_dkk").alias("subscription_plan_key"),
        "plan",
        "billing_cycle",
        "amount_dkk",
        "currency",
        "valid_from",
        "valid_to",
        cycle_months("billing_cycle", cycle_table, 0).alias("billing_cycle_number"),
    )


def fact_telemetry(telemetry: DataFrame) -> DataFrame:
    """Telemetry without raw payload text or audit columns."""
    return _drop_audit(telemetry).drop("payload_raw").withColumnRenamed("event_id", "machine_event_id")
