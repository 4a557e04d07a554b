"""Small made-up feed tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.plans.warehouse import Warehouse
from cadence.sources.schemas import FEEDS

LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

#: A lookup with codes, an alias, a padded name and a mixed-case key (made up).
COUNTRIES = [
    {"country_code": "DK", "country_name": "Denmark"},
    {"country_code": "UK", "country_name": "United Kingdom"},
    {"country_code": "Czech", "country_name": " Czech Republic"},
    {"country_code": "Denmark", "country_name": " Denmark"},
]


def feed(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = FEEDS[name].schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def warehouse(spark: SparkSession, **rows: list[dict]) -> Warehouse:
    data = {"dim_country": COUNTRIES, **rows}
    raw = {name: feed(spark, name, data.get(name, [])) for name in FEEDS}
    return Warehouse(spark, raw, LOADED)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def order(order_id, customer, dealer, contract, *, vin=None, email=None, price=2990, ptype="MC", currency="DKK", notes=None, discount=None):
    return {
        "order_id": order_id,
        "vin": vin,
        "contract_date": d(contract) if contract else None,
        "raw": {"notes": notes, "discount_pct": discount, "dealer_payload_version": None, "source_system": None},
        "customer": {"customer_external_id": customer, "customer_name": f"name {customer}", "vat": None,
                     "country_code": None, "contact": {"phone": None, "email": email}},
        "dealer": {"dealer_id": dealer, "dealer_name": None, "region": None, "country": None, "onboard_date": None},
        "product": {"product_type": ptype, "list_price_dkk": price, "currency": currency},
        "month": (contract or "2024-01-01")[:7],
    }


def dealer(dealer_id, month, *, updated=None, country=None, billing_country=None, name="Dealer"):
    return {
        "dealer_id": dealer_id, "name": name, "country": country, "updated_at": ts(updated) if updated else None,
        "billing_address": {"line1": None, "city": None, "postal_code": None, "country_code": billing_country},
        "snapshot_month": month,
    }


def invoice(invoice_id, sub, start, end, amount, *, vin="V1", plan="basic", cycle="monthly", month=None, paid=None, currency="DKK"):
    return {
        "invoice_id": invoice_id, "subscription_id": sub, "vin": vin, "plan": plan, "billing_cycle": cycle,
        "amount_dkk": amount, "currency": currency, "status": "paid",
        "period_start": d(start) if start else None, "period_end": d(end) if end else None,
        "paid_at": ts(paid) if paid else None, "month": month or (start or "2024-01-01")[:7],
    }


def terms(sub, start, end=None, *, vin="V1", plan="basic", cycle="monthly", status="active", month=None, updated=None):
    return {
        "subscription_id": sub, "vin": vin, "plan": plan, "billing_cycle": cycle, "status": status,
        "start_date": d(start) if start else None, "end_date": d(end) if end else None,
        "updated_at": ts(updated) if updated else None, "month": month or start[:7],
    }
