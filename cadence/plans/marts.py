"""Marts: facts attributed to customers and distributors, the revenue ledger and daily MRR.

Subscription facts reach customers and distributors only through the machine (VIN):
the bridge built from sell-out maps each VIN to its (customer, distributor) pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.cycles import MRR_CYCLE_MONTHS, cycle_months
from cadence.functions.dates import utc_date
from cadence.functions.literals import date_literal
from cadence.functions.text import NOT_AVAILABLE
from cadence.operators.calendar import expand_days

INVOICE_COLUMNS = (
    "invoice_key", "invoice_id", "subscription_key", "vin", "plan", "billing_cycle", "amount_dkk", "currency",
    "status", "period_start", "period_end", "issue_date", "due_date", "paid_at", "created_at", "updated_at",
    "source_system", "_month", "amount_check", "period_check", "valid_subscription_invoice",
)


def mart_sell_out(fact: DataFrame, customers: DataFrame, distributors: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with customer, primary distributor and product keys.

    Three left joins; the distributor id comes from the dimension (NULL when the
    primary distributor is absent from the latest snapshot) and the product matches
    on type and price, ignoring currency.
    """
    c = customers.select(F.col("customer_external_id").alias("__cid"), "customer_key")
    d = distributors.select(F.col("distributor_id").alias("__did"), F.col("distributor_id").alias("__dim_did"))
    p = products.select(
        F.col("product_type").alias("__ptype"), F.col("list_price_dkk").alias("__pprice"), "product_type_key",
        F.col("product_type").alias("__dim_ptype"),
    )
    out = (
        fact.join(c, fact["customer_customer_external_id"] == F.col("__cid"), "left")
        .join(d, fact["distributor_id"] == F.col("__did"), "left")
        .join(
            p,
            (fact["product_product_type"] == F.col("__ptype")) & (fact["product_list_price_dkk"] == F.col("__pprice")),
            "left",
        )
    )
    return out.select(
        "order_key", "order_id", "contract_date", "activate_date", "occurred_at", "vin", "customer_key",
        F.col("__dim_did").alias("distributor_id"), "product_type_key", F.col("__dim_ptype").alias("product_type"),
        "product_list_price_dkk", F.col("product_currency").alias("currency"), "order_type", "_month",
        F.col("raw_notes").alias("notes"), F.col("raw_discount_pct").alias("discount_pct"),
        F.col("raw_dealer_payload_version").alias("distributor_payload_version"),
        F.col("raw_source_system").alias("source_system"),
    )


def mart_vin_bridge(sold_vins: DataFrame, sell_out_mart: DataFrame) -> DataFrame:
    """Distinct (vin, customer_key, distributor_id) of sold machines.

    Equivalent to left-joining the distinct VINs to the sell-out mart: a NULL VIN
    matches nothing and gives one all-NULL row; a machine sold to two customers or
    credited to two distributors gives several rows. Computed as one partially
    aggregated ``distinct`` over the mart instead of a join.
    """
    vin = F.col("vin")
    sold = sell_out_mart.select(
        vin,
        F.when(vin.isNotNull(), F.col("customer_key")).alias("customer_key"),
        F.when(vin.isNotNull(), F.col("distributor_id")).alias("distributor_id"),
    )
    null_row = sold_vins.where(vin.isNull()).select(
        vin, F.lit(None).cast("string").alias("customer_key"), F.lit(None).cast("string").alias("distributor_id")
    )
    return sold.where(vin.isNotNull()).unionByName(null_row).distinct()


def vin_attribution(bridge: DataFrame, customers: DataFrame, distributors: DataFrame) -> DataFrame:
    """Per bridge row, the customer and distributor keys as found in their dimensions.

    Attributing a fact is a left join on VIN to the bridge, then to the customer and
    distributor dimensions. Left joins associate, so the two dimension joins are done
    once on the (small) bridge and each fact is joined only once, to this result.
    """
    c = customers.select(F.col("customer_key").alias("__ck"), F.col("customer_key").alias("__dim_ck"))
    d = distributors.select(F.col("distributor_id").alias("__did"), F.col("distributor_id").alias("__dim_did"))
    out = (
        bridge.where(F.col("vin").isNotNull())
        .join(c, bridge["customer_key"] == F.col("__ck"), "left")
        .join(d, bridge["distributor_id"] == F.col("__did"), "left")
    )
    return out.select(
        F.col("vin").alias("__attr_vin"),
        F.col("__dim_ck").alias("customer_key"),
        F.col("__dim_did").alias("distributor_id"),
    )


def latest_owner_attribution(sell_out_mart: DataFrame, customers: DataFrame, distributors: DataFrame) -> DataFrame:
    """One bridge row per non-NULL VIN: the keys of its latest sale (latest contract
    date, then greatest order id), then attributed through the dimensions."""
    latest = (
        sell_out_mart.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.max(F.struct("contract_date", "order_id", "customer_key", "distributor_id")).alias("s"))
        .select("vin", F.col("s.customer_key").alias("customer_key"), F.col("s.distributor_id").alias("distributor_id"))
    )
    return vin_attribution(latest, customers, distributors)


def attribute_by_vin(fact: DataFrame, attribution: DataFrame, missing: str | None = None) -> DataFrame:
    """Left join a fact to the VIN attribution: a VIN with two owners doubles the row;
    unsold machines, NULL VINs and the filler ``missing`` get NULL keys.

    Rows without a machine match nothing. They are given many different keys, none of them a
    VIN, so that they are dealt over the cluster instead of meeting in one task."""
    vin = fact["vin"]
    none = vin.isNull() if missing is None else vin.isNull() | (vin == missing)
    scattered = F.concat(F.lit("\0"), F.pmod(F.xxhash64(fact.columns[0]), F.lit(4096)).cast("string"))
    joined = fact.join(attribution, F.when(none, scattered).otherwise(vin) == F.col("__attr_vin"), "left")
    return joined.drop("__attr_vin")


def mart_invoices(
    fact: DataFrame, attribution: DataFrame, plans: DataFrame, *, strict_plan: bool = False
) -> DataFrame:
    """Valid invoices attributed by VIN, with the matching plan version key.

    By default the plan version matches on plan and amount only, so an amount used by
    two cycles or versions of a plan repeats the invoice; ``strict_plan`` also matches
    billing cycle and currency.
    """
    valid = fact.where(F.col("valid_subscription_invoice"))
    attributed = attribute_by_vin(valid, attribution)
    keys = ["plan", "amount_dkk"] + (["billing_cycle", "currency"] if strict_plan else [])
    p = plans.select(*[F.col(k).alias(f"__p_{k}") for k in keys], "subscription_plan_key")
    cond = None
    for k in keys:
        term = attributed[k] == F.col(f"__p_{k}")
        cond = term if cond is None else cond & term
    joined = attributed.join(p, cond, "left")
    return joined.select(*INVOICE_COLUMNS, "customer_key", "distributor_id", "subscription_plan_key")


def mart_subscription_events(fact: DataFrame, attribution: DataFrame) -> DataFrame:
    """Billing events attributed by VIN, attribute columns renamed."""
    renamed = fact.withColumnsRenamed({"attributes_billing_cycle": "billing_cycle", "attributes_plan": "plan"})
    return attribute_by_vin(renamed, attribution).select(
        "subscription_event_key", "subscription_event_id", "subscription_key", "vin", "event_type", "occurred_at",
        "effective_at", "source_system", "_month", "billing_cycle", "plan", "customer_key", "distributor_id",
    )


def first_invoice_amounts(invoices_mart: DataFrame) -> DataFrame:
    """Per non-NULL subscription key, the amount of its first invoice row by period
    start (NULL first), then invoice id: one partially aggregated ``min``."""
    return (
        invoices_mart.where(F.col("subscription_key").isNotNull())
        .groupBy("subscription_key")
        .agg(F.min(F.struct("period_start", "invoice_id", "amount_dkk")).alias("f"))
        .select(F.col("subscription_key").alias("__fk"), F.col("f.amount_dkk").alias("plan_amount_dkk"))
    )


def mart_subscription_terms(
    terms: DataFrame, attribution: DataFrame, invoices_mart: DataFrame, plans: DataFrame
) -> DataFrame:
    """Contracts attributed by VIN and priced by their first valid invoice.

    The plan key matches plan, cycle and that amount; a free first period prices the
    contract at 0.
    """
    priced = terms.join(first_invoice_amounts(invoices_mart), terms["subscription_key"] == F.col("__fk"), "left")
    p = plans.select(
        F.col("plan").alias("__pp"), F.col("billing_cycle").alias("__pc"), F.col("amount_dkk").alias("__pa"),
        "subscription_plan_key",
    )
    keyed = priced.join(
        p,
        (priced["plan"] == F.col("__pp")) & (priced["billing_cycle"] == F.col("__pc")) & (priced["plan_amount_dkk"] == F.col("__pa")),
        "left",
    )
    return attribute_by_vin(keyed, attribution).select(
        "subscription_id", "vin", "plan", "billing_cycle", "status", "start_date", "end_date", "created_at",
        "updated_at", "source_system", "_month", "subscription_key", "plan_amount_dkk", "subscription_plan_key",
        "customer_key", "distributor_id",
    )


def mart_telemetry(fact: DataFrame, attribution: DataFrame) -> DataFrame:
    """Telemetry attributed by VIN; the filler VIN and unsold machines get NULL keys."""
    return attribute_by_vin(fact, attribution, missing=NOT_AVAILABLE)


def equipment_revenue(sell_out_mart: DataFrame) -> DataFrame:
    """Ledger rows of equipment sales: list price on the contract date. Discounts are not applied."""
    return sell_out_mart.select(
        F.col("contract_date").alias("revenue_date"), "vin", "customer_key", "distributor_id",
        F.col("product_list_price_dkk").alias("revenue_dkk"), F.lit("sell_out").alias("revenue_source"),
    )


def subscription_revenue(invoices_mart: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ledger rows of subscription invoices on the UTC payment date (NULL when unpaid), with
    the columns ``keep`` of the invoices."""
    return invoices_mart.select(
        utc_date("paid_at").alias("revenue_date"), "vin", "customer_key", "distributor_id",
        F.col("amount_dkk").alias("revenue_dkk"), F.lit("subscription").alias("revenue_source"), *keep,
    )


def mart_total_revenue(sell_out_mart: DataFrame, invoices_mart: DataFrame) -> DataFrame:
    """Ledger of equipment sales and subscription invoices."""
    return equipment_revenue(sell_out_mart).unionByName(subscription_revenue(invoices_mart))


def mrr_units(amount: Column, cycle: Column, table: Mapping[str, int] = MRR_CYCLE_MONTHS, default: int = 1) -> Column:
    """Twelve times the monthly amount as an exact integer (``amount * 12 / months``).

    Summing these and dividing by 12 once avoids order-dependent floating-point sums.
    Every cycle length must divide twelve.
    """
    factors = {}
    for name, months in {**table, None: default}.items():
        if 12 % months:
            raise ValueError(f"cycle of {months} months does not divide a year")
        factors[name] = 12 // months
    c = cycle
    expr = None
    for name, f in factors.items():
        if name is None:
            continue
        expr = F.when(c == name, F.lit(f)) if expr is None else expr.when(c == name, F.lit(f))
    factor = expr.otherwise(F.lit(factors[None])) if expr is not None else F.lit(factors[None])
    return amount * factor.cast("long")


def mrr_dkk(amount: Column, cycle: Column, table: Mapping[str, int] = MRR_CYCLE_MONTHS, default: int = 1) -> Column:
    """Monthly amount of an invoice as a double (``amount / months``)."""
    return amount.cast("double") / cycle_months(cycle, table, default)


def active_invoice_rows(invoices: DataFrame, as_of: dt.date | Column | None) -> DataFrame:
    """Invoice rows whose period can contribute MRR up to ``as_of``."""
    start, end = F.col("period_start"), F.col("period_end")
    cut = date_literal(as_of)
    return invoices.where(start.isNotNull() & end.isNotNull() & (start <= end) & (start <= cut))


def mart_daily_mrr(
    invoices_mart: DataFrame,
    as_of: dt.date | Column | None = None,
    table: Mapping[str, int] = MRR_CYCLE_MONTHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per invoice row and day of its period, up to ``as_of``, with the
    invoice's monthly-equivalent amount and its columns ``keep``. Not aggregated: repeated invoice rows repeat
    their days and two periods sharing a boundary day both count on it."""
    cut = date_literal(as_of)
    # The amount is worked out once per invoice, not once per day.
    monthly = mrr_dkk(F.col("amount_dkk"), F.col("billing_cycle"), table)
    rows = active_invoice_rows(invoices_mart, cut).withColumn("mrr_dkk", monthly)
    expanded = expand_days(rows, F.col("period_start"), F.least(F.col("period_end"), cut), "period_date")
    return expanded.select(
        "period_date", "invoice_key", "subscription_key", "plan", "billing_cycle", "mrr_dkk", *keep
    )
