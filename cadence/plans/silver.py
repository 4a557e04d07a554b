"""Silver layer: deduplicate, flatten, trim, standardise and flag the bronze rows.

Each model renames the bronze load stamp to ``bronze_loaded_at_utc`` and stamps its
own load time. "Fill" means NULL becomes ``'not available'``; an empty string stays
empty. Trimming strips Unicode white space at both ends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.json import with_field_texts
from cadence.functions.literals import timestamp_literal
from cadence.functions.text import fill_missing, trim_ws
from cadence.operators.joins import left_join_lookup
from cadence.operators.shape import flag_rules
from cadence.operators.top import keep_first

#: Invoice amounts on the price list, in whole DKK.
ALLOWED_AMOUNTS: tuple[int, ...] = (0, 2990, 3290, 8490, 29990)

#: Telemetry payload keys extracted as text.
PAYLOAD_KEYS: tuple[str, ...] = ("job_type", "product_type", "duration_min", "offset_type", "method", "point_type")


def _stamps(bronze_col: str, new_col: str, loaded_at: dt.datetime | Column | None) -> list[Column]:
    return [F.col(bronze_col).alias("bronze_loaded_at_utc"), timestamp_literal(loaded_at).alias(new_col)]


def silver_distributors(
    bronze: DataFrame, countries: DataFrame, loaded_at: dt.datetime | Column | None = None
) -> DataFrame:
    """One row per raw ``(dealer_id, _snapshot_month)`` (NULL id included).

    The kept row has the greatest ``updated_at``, then ``created_at`` (NULLs last),
    remaining ties broken by the other columns, greatest first. Keys compare before
    trimming, so ``' D1'`` and ``'D1'`` both survive as ``'D1'``. Country columns map
    ``upper(trim(value))`` through the lookup, else keep ``trim(value)``.
    """
    keys = ["dealer_id", "_snapshot_month"]
    first = ["updated_at", "created_at"]
    rest = [c for c in bronze.columns if c not in keys + first]
    deduped = keep_first(bronze, keys, [F.col(c).desc_nulls_last() for c in first + rest])

    def std(col: Column, out: str, df: DataFrame) -> DataFrame:
        t = trim_ws(col)
        return left_join_lookup(df, countries, F.upper(t), "country_code", "country_name", out, t)

    base = deduped.select(
        trim_ws("dealer_id").alias("dealer_id"),
        F.col("sf_account_id"),
        trim_ws("name").alias("name"),
        fill_missing(trim_ws("vat_number")).alias("vat_number"),
        trim_ws("partner_tier").alias("partner_tier"),
        trim_ws("status").alias("status"),
        trim_ws("region").alias("region"),
        F.col("country").alias("__country_raw"),
        trim_ws("currency").alias("currency"),
        "partner_since",
        "is_deleted",
        "created_at",
        "updated_at",
        "_snapshot_month",
        trim_ws("_source").alias("_source"),
        fill_missing(trim_ws("primary_contact.name")).alias("primary_contact_name"),
        fill_missing(trim_ws("primary_contact.email")).alias("primary_contact_email"),
        fill_missing(trim_ws("primary_contact.phone")).alias("primary_contact_phone"),
        fill_missing(trim_ws("billing_address.line1")).alias("billing_address_line1"),
        trim_ws("billing_address.city").alias("billing_address_city"),
        F.coalesce(F.col("billing_address.postal_code"), F.lit(0).cast("bigint")).alias("billing_address_postal_code"),
        F.col("billing_address.country_code").alias("__billing_country_raw"),
        *_stamps("_loaded_at_utc", "_loaded_at_utc", loaded_at),
    )
    out = std(F.col("__country_raw"), "country", base)
    out = std(F.col("__billing_country_raw"), "billing_address_country_code", out)
    return out.select(
        "dealer_id", "sf_account_id", "name", "vat_number", "partner_tier", "status", "region", "country",
        "currency", "partner_since", "is_deleted", "created_at", "updated_at", "_snapshot_month", "_source",
        "primary_contact_name", "primary_contact_email", "primary_contact_phone", "billing_address_line1",
        "billing_address_city", "billing_address_postal_code", "billing_address_country_code",
        "bronze_loaded_at_utc", "_loaded_at_utc",
    )


def silver_sell_out(bronze: DataFrame, countries: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Flatten the order structs into ``struct_field`` columns and trim them.

    Every row is kept. ``customer_vat`` is filled. ``dealer_country`` maps the
    untrimmed, case-sensitive value through the lookup, else keeps it trimmed.
    """
    base = bronze.select(
        "order_id", "order_type", "vin", "contract_date", "activate_date", "occurred_at", "_month", "_source",
        trim_ws("raw.notes").alias("raw_notes"),
        trim_ws("raw.discount_pct").alias("raw_discount_pct"),
        trim_ws("raw.dealer_payload_version").alias("raw_dealer_payload_version"),
        trim_ws("raw.source_system").alias("raw_source_system"),
        trim_ws("customer.contact.phone").alias("customer_contact_phone"),
        trim_ws("customer.contact.email").alias("customer_contact_email"),
        trim_ws("customer.country_code").alias("customer_country_code"),
        trim_ws("customer.customer_name").alias("customer_customer_name"),
        fill_missing(trim_ws("customer.vat")).alias("customer_vat"),
        trim_ws("customer.customer_external_id").alias("customer_customer_external_id"),
        F.col("dealer.country").alias("__dealer_country_raw"),
        F.col("dealer.onboard_date").alias("dealer_onboard_date"),
        trim_ws("dealer.dealer_name").alias("dealer_dealer_name"),
        trim_ws("dealer.region").alias("dealer_region"),
        trim_ws("dealer.dealer_id").alias("dealer_dealer_id"),
        F.col("product.list_price_dkk").alias("product_list_price_dkk"),
        trim_ws("product.currency").alias("product_currency"),
        trim_ws("product.product_type").alias("product_product_type"),
        *_stamps("loaded_at_utc", "loaded_at_utc", loaded_at),
    )
    raw_country = F.col("__dealer_country_raw")
    out = left_join_lookup(base, countries, raw_country, "country_code", "country_name", "dealer_country", trim_ws(raw_country))
    return out.select(
        "order_id", "order_type", "vin", "contract_date", "activate_date", "occurred_at", "_month", "_source",
        "raw_notes", "raw_discount_pct", "raw_dealer_payload_version", "raw_source_system",
        "customer_contact_phone", "customer_contact_email", "customer_country_code", "customer_customer_name",
        "customer_vat", "customer_customer_external_id", "dealer_country", "dealer_onboard_date",
        "dealer_dealer_name", "dealer_region", "dealer_dealer_id", "product_list_price_dkk", "product_currency",
        "product_product_type", "bronze_loaded_at_utc", "loaded_at_utc",
    )


def invoice_rules(allowed_amounts: Sequence[int] = ALLOWED_AMOUNTS) -> dict[str, tuple[Column, str, str]]:
    """The invoice checks: off-list amounts and empty or inverted billing periods.

    A NULL amount or period bound cannot be shown wrong and counts as valid."""
    amount, start, end = F.col("amount_dkk"), F.col("period_start"), F.col("period_end")
    return {
        "amount_check": (amount.isNotNull() & ~amount.isin(*allowed_amounts), "incorrect amount", "correct amount"),
        "period_check": (start.isNotNull() & end.isNotNull() & (start >= end), "invalid period", "valid period"),
    }


def silver_invoices(
    bronze: DataFrame,
    loaded_at: dt.datetime | Column | None = None,
    allowed_amounts: Sequence[int] = ALLOWED_AMOUNTS,
) -> DataFrame:
    """Flag invoices by :func:`invoice_rules`; keep every row. Status, currency and cycle are
    not checked."""
    cols = [c for c in bronze.columns if c != "_loaded_at_utc"]
    stamped = bronze.select(*cols, *_stamps("_loaded_at_utc", "loaded_at_utc", loaded_at))
    return flag_rules(stamped, invoice_rules(allowed_amounts), "valid_subscription_invoice")


def silver_subscription_events(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Replace the ``attributes`` struct by its trimmed plan and cycle."""
    return bronze.select(
        "event_id", "subscription_id", "vin", "event_type", "occurred_at", "effective_at", "source_system",
        "_month", "_source",
        trim_ws("attributes.billing_cycle").alias("attributes_billing_cycle"),
        trim_ws("attributes.plan").alias("attributes_plan"),
        *_stamps("_loaded_at_utc", "loaded_at_utc", loaded_at),
    )


def silver_subscription_terms(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Contracts carried over unchanged (versions and repeats kept); audit columns only."""
    cols = [c for c in bronze.columns if c != "_loaded_at_utc"]
    return bronze.select(*cols, *_stamps("_loaded_at_utc", "loaded_at_utc", loaded_at))


def silver_telemetry(bronze: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Extract six payload fields from ``payload_raw`` as text; fill missing ids.

    The JSON text is parsed once per row. A field is NULL when the text is not valid
    JSON, lacks the key, or holds null, an object or an array there; numbers keep
    their written form (``12.50`` stays ``12.50``).
    """
    parsed = with_field_texts(bronze, "payload_raw", PAYLOAD_KEYS, "payload_")
    return parsed.select(
        "event_id", "session_id", "event_type", "event_time", "event_date", "received_at_utc", "payload_raw",
        *[f"payload_{k}" for k in PAYLOAD_KEYS],
        "year", "day", "_month", "_source",
        *_stamps("_loaded_at_utc", "loaded_at_utc", loaded_at),
        fill_missing("vin").alias("vin"),
        fill_missing("project_id").alias("project_id"),
    )
