"""Hand-computed cases of reports, JSON texts, empty tables and late telemetry. Inputs are made up."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

import pytest
from builders import feed

from cadence.functions.json import json_field_text
from cadence.plans import measures
from cadence.streaming import hourly_event_counts, read_hourly_counts

D = dt.date


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"k":12.50}', "12.50"), ('{"k":1} xyz', None), ('{"k":1}]', None), ('{"k":1}{"k":2}', None),
        ('{"m":{"k":12.0},"k":12.00}', "12.00"), ('{"k":1,"k":2.50}', "2.50"), (' {"k":"a"} ', "a"),
        ('{"k":"a","m":{"z":1,"z":2}}', "a"), ("{'k':1}", None), ('{"k":-0}', "-0"), ('{"k":{"z":1,"z":2}}', None),
    ],
)
def test_json_counts_only_if_the_whole_text_is_valid(spark, text, expected):
    row = spark.createDataFrame([(text,)], "raw string").select(json_field_text("raw", "k").alias("k")).first()
    assert row.k == expected


def test_price_changes_stay_within_a_currency(spark):
    plans = [
        ("basic", "monthly", D(2021, 1, 1), 2990, "DKK"), ("basic", "monthly", D(2021, 2, 1), 2990, "EUR"),
        ("basic", "monthly", D(2021, 3, 1), None, "DKK"), ("basic", "monthly", D(2022, 1, 1), 3290, "DKK"),
    ]
    table = spark.createDataFrame(plans, "plan string, billing_cycle string, valid_from date, amount_dkk long, currency string")
    assert [tuple(r) for r in measures.plan_price_changes(table).collect()] == [("basic", "monthly", D(2022, 1, 1), 2990, 3290, "DKK")]


def test_void_invoices_are_not_open(spark):
    rows = [("basic", 100, D(2024, 1, 5), D(2024, 1, 20), None, s) for s in ("open", "void", None)]
    table = spark.createDataFrame(rows, "plan string, amount_dkk long, issue_date date, due_date date, paid_at timestamp, status string")
    got = measures.open_invoices_month_end(table, D(2024, 1, 31)).collect()
    assert [tuple(r) for r in got] == [(D(2024, 1, 31), "basic", 2, 200, 2)]


def test_churn_stops_at_the_report_date(spark):
    rows = [("pro", "monthly", "churned", D(2024, 3, 9), 100), ("pro", "yearly", "active", D(2024, 3, 1), 900), ("pro", "monthly", "churned", D(2025, 3, 9), 100)]
    table = spark.createDataFrame(rows, "plan string, billing_cycle string, status string, end_date date, plan_amount_dkk long")
    got = measures.subscription_churn_monthly(table, D(2024, 12, 31)).collect()
    assert [tuple(r) for r in got] == [(D(2024, 3, 1), "pro", 2, 1, 1200)]


def test_late_telemetry_counts_in_whatever_order_files_are_read(spark, scratch):
    base = scratch / uuid4().hex
    days = [D(2024, 6, 30), D(2024, 1, 1), D(2024, 6, 9), D(2024, 1, 1)]
    for day in days:
        time = dt.datetime.combine(day, dt.time(8), dt.timezone.utc)
        row = {"event_id": "e", "event_type": "job", "event_time": time, "year": day.year, "day": day}
        feed(spark, "telemetry_machine", [row]).write.mode("append").partitionBy("year", "day").parquet(f"{base}/in")
        hourly_event_counts(spark, f"{base}/in", f"{base}/out", f"{base}/state", max_files_per_trigger=1).awaitTermination()
    counts = {r.hour.month: r.events for r in read_hourly_counts(spark, f"{base}/out").where("hour < '2024-06-01'").collect()}
    assert counts == {1: 2}
    assert read_hourly_counts(spark, f"{base}/out").groupBy().sum("events").first()[0] == len(days)
