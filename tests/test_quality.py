"""Each data quality check finds exactly the defect planted for it among clean, made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import COUNTRIES, d, dealer, feed, invoice, order, terms, ts

from cadence.jobs import quality
from cadence.sources.schemas import FEEDS

D = dt.date


def telemetry(event_id, payload, day="2024-03-05"):
    return {"event_id": event_id, "vin": "V1", "project_id": "P", "event_time": ts(day), "event_date": d("2024-03-05"), "payload_raw": payload, "year": 2024, "day": d(day)}


def sold(order_id, contract="2024-03-05", active=None, month=None, **values):
    made = order(order_id, "C1", "D1", contract, vin="V1", **values)
    return made | {"activate_date": d(active or "2024-03-09"), "month": month or made["month"]}


def billed(invoice_id, amount=2990, start="2024-03-01", end="2024-03-31", paid=None):
    return invoice(invoice_id, "S1", start, end, amount, paid=paid or start)


ROWS = {
    "dim_country": COUNTRIES,
    "distributors": [dealer("D1", "2024-03", country="DK"), dealer("D2", "2024-03", country="Narnia")],
    "sell_out": [
        sold("fine"), sold("negative", price=-5), sold("early", active="2024-03-01"), sold("misfiled", month="2024-04"), sold("twice"), sold("twice"), sold(" padded"),
    ],
    "subscription_invoices": [billed("fine"), billed("off-list", 77), billed("no-period", end="2024-03-01"), billed("paid-late", paid="2024-04-02")],
    "subscription_terms": [terms("fine", "2024-03-01", "2024-04-01"), terms("no-life", "2024-03-01", "2024-03-01"), terms("no-machine", "2024-03-01", vin=None)],
    "subscription_events": [{"event_id": "fine", "month": "2024-03"}],
    "telemetry_machine": [
        telemetry("fine", '{"job_type":"a","duration_min":12}'), telemetry("delayed", "{}", "2024-03-06"), telemetry("broken", '{"job_type":"a"'),
        telemetry("quoted", '{"duration_min":"12"}'), telemetry("numeric", '{"method":7}'),
    ],
}

FINDINGS = {
    "dq_primary_key": [("clean_sell_out", "twice", None, 2)],
    "dq_whitespace": [("clean_sell_out", "order_id", 1)],
    "dq_negative_or_null_amounts": [("clean_sell_out", "negative", -5)],
    "dq_unexpected_amounts": [("basic", "monthly", 77, 1)],
    "dq_date_order": [
        ("activation_before_contract", "early", D(2024, 3, 5), D(2024, 3, 1)),
        ("contract_end_not_after_start", "no-life", D(2024, 3, 1), D(2024, 3, 1)),
        ("period_end_not_after_start", "no-period", D(2024, 3, 1), D(2024, 3, 1)),
    ],
    "dq_partition_month": [("contract_date_outside_month", "misfiled", D(2024, 3, 5), D(2024, 4, 1)), ("paid_at_outside_month", "paid-late", D(2024, 4, 2), D(2024, 3, 1))],
    "dq_same_date": [("event_date_not_day", "delayed", D(2024, 3, 5), D(2024, 3, 6)), ("paid_not_on_period_start", "paid-late", D(2024, 4, 2), D(2024, 3, 1))],
    "dq_invalid_invoice_count": [(2, 1, 1, 0)],
    "dq_row_counts": [
        ("check_invoices", 4), ("clean_distributors", 2), ("clean_sell_out", 7), ("clean_subscription_events", 1), ("clean_subscription_terms", 3), ("parse_telemetry", 5),
    ],
    "dq_type_conformance": [("duration_min", 1), ("job_type", 0), ("method", 1), ("offset_type", 0), ("payload_raw", 1), ("point_type", 0), ("product_type", 0)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    for name in FEEDS:
        feed(spark, name, ROWS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("check", FINDINGS)
def test_only_the_planted_defect_is_found(spark, root, check):
    got = getattr(quality, check)(spark, root).collect()
    assert sorted((tuple(r) for r in got), key=str) == FINDINGS[check]


def test_profiles_name_the_column(spark, root):
    missing = {(r.table_name, r.column_name): r.null_rows for r in quality.dq_null_profile(spark, root).collect()}
    assert missing["clean_subscription_terms", "vin"] == 1
    assert ("check_invoices", "amount_dkk") not in missing
    values = {(r.table_name, r.column_name, r.value): r.rows for r in quality.dq_distinct_values(spark, root).collect()}
    assert values["clean_distributors", "country", "Narnia"] == values["clean_distributors", "country", "Denmark"] == 1
