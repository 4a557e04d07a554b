"""Declared schemas of the raw feeds and the country lookup.

Feeds are read with these schemas instead of inference: inference costs an extra
scan, leaves JSON dates as strings, and can silently turn a quoted number into NULL.
Partition columns (``month``, ``snapshot_month``, ``year``/``day``) come last, as
Spark places them when reading ``key=value`` folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

COUNTRY_DDL = "country_code STRING, country_name STRING"

DISTRIBUTORS_DDL = (
    "dealer_id STRING, sf_account_id STRING, name STRING, vat_number STRING, partner_tier STRING, "
    "status STRING, region STRING, country STRING, currency STRING, partner_since DATE, "
    "is_deleted BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP, "
    "primary_contact STRUCT<name: STRING, email: STRING, phone: STRING>, "
    "billing_address STRUCT<line1: STRING, city: STRING, postal_code: BIGINT, country_code: STRING>, "
    "snapshot_month STRING"
)

SELL_OUT_DDL = (
    "order_id STRING, order_type STRING, vin STRING, contract_date DATE, activate_date DATE, "
    "occurred_at TIMESTAMP, "
    "raw STRUCT<notes: STRING, discount_pct: STRING, dealer_payload_version: STRING, source_system: STRING>, "
    "customer STRUCT<customer_external_id: STRING, customer_name: STRING, vat: STRING, "
    "country_code: STRING, contact: STRUCT<phone: STRING, email: STRING>>, "
    "dealer STRUCT<dealer_id: STRING, dealer_name: STRING, region: STRING, country: STRING, onboard_date: DATE>, "
    "product STRUCT<product_type: STRING, list_price_dkk: BIGINT, currency: STRING>, "
    "month STRING"
)

SUBSCRIPTION_TERMS_DDL = (
    "subscription_id STRING, vin STRING, plan STRING, billing_cycle STRING, status STRING, "
    "start_date DATE, end_date DATE, created_at TIMESTAMP, updated_at TIMESTAMP, source_system STRING, "
    "month STRING"
)

SUBSCRIPTION_INVOICES_DDL = (
    "invoice_id STRING, subscription_id STRING, vin STRING, plan STRING, billing_cycle STRING, "
    "amount_dkk BIGINT, currency STRING, status STRING, period_start DATE, period_end DATE, "
    "issue_date DATE, due_date DATE, paid_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP, "
    "source_system STRING, month STRING"
)

SUBSCRIPTION_EVENTS_DDL = (
    "event_id STRING, subscription_id STRING, vin STRING, event_type STRING, occurred_at TIMESTAMP, "
    "effective_at TIMESTAMP, source_system STRING, attributes STRUCT<plan: STRING, billing_cycle: STRING>, "
    "month STRING"
)

TELEMETRY_DDL = (
    "event_id STRING, session_id STRING, vin STRING, project_id STRING, event_type STRING, "
    "event_time TIMESTAMP, event_date DATE, received_at_utc TIMESTAMP, payload_raw STRING, "
    "payload STRUCT<job_type: STRING, product_type: STRING, duration_min: BIGINT, "
    "offset_type: STRING, method: STRING, point_type: STRING>, "
    "year INT, day DATE"
)


@dataclass(frozen=True)
class FeedSpec:
    """A raw feed: its table name, landing folder, schema and partition columns."""

    name: str
    folder: str
    ddl: str
    partition_columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


#: The six raw feeds and the lookup, by table name. ``folder`` is the conventional
#: landing folder of a JSON feed relative to the lake root.
FEEDS: dict[str, FeedSpec] = {
    "dim_country": FeedSpec("dim_country", "seeds/dim_country", COUNTRY_DDL, ()),
    "distributors": FeedSpec("distributors", "crm/distributors", DISTRIBUTORS_DDL, ("snapshot_month",)),
    "sell_out": FeedSpec("sell_out", "distributor_api/sales_orders", SELL_OUT_DDL, ("month",)),
    "subscription_terms": FeedSpec(
        "subscription_terms", "billing/subscription/terms", SUBSCRIPTION_TERMS_DDL, ("month",)
    ),
    "subscription_invoices": FeedSpec(
        "subscription_invoices", "erp/invoices/subscription", SUBSCRIPTION_INVOICES_DDL, ("month",)
    ),
    "subscription_events": FeedSpec(
        "subscription_events", "billing/subscription/events", SUBSCRIPTION_EVENTS_DDL, ("month",)
    ),
    "telemetry_machine": FeedSpec("telemetry_machine", "telemetry/machine_events", TELEMETRY_DDL, ("year", "day")),
}

FEED_NAMES: tuple[str, ...] = tuple(FEEDS)
