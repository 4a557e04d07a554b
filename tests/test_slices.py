"""Slices of the recurring-revenue measures add up to their totals. Rows are made up."""

from __future__ import annotations

import pytest
from builders import d, invoice, terms, warehouse

from cadence.plans import measures


@pytest.fixture(scope="module")
def marts(spark):
    wh = warehouse(
        spark,
        subscription_terms=[terms("S1", "2024-01-01", vin="V1"), terms("S2", "2024-01-10", "2024-02-10", vin="V2", cycle="yearly")],
        subscription_invoices=[
            invoice("I1", "S1", "2024-01-01", "2024-01-31", 2990, vin="V1"),
            invoice("I2", "S1", "2024-02-01", "2024-02-29", 2990, vin="V1"),
            invoice("I3", "S2", "2024-01-10", "2025-01-09", 29990, vin="V2", cycle="yearly"),
        ],
    )
    return wh


def _slices(frame, when, amount):
    return {(r[when].isoformat(), r.billing_cycle): r[amount] for r in frame.collect()}


def test_period_end_mrr_by_cycle(marts):
    found = measures.period_end_mrr(marts.mart_invoices, d("2024-02-29"), by=["billing_cycle"])
    assert _slices(found, "month", "arr_dkk") == {
        ("2024-01-01", "monthly"): 35880, ("2024-01-01", "yearly"): 29990,
        ("2024-02-01", "monthly"): 35880, ("2024-02-01", "yearly"): 29990,
    }


def test_new_arr_by_cycle_of_the_first_invoice(marts):
    found = measures.new_arr_first_invoice(marts.mart_invoices, by=["billing_cycle"])
    assert _slices(found, "month", "new_arr_dkk") == {("2024-01-01", "monthly"): 35880, ("2024-01-01", "yearly"): 29990}


def test_arr_trend_slices_add_up(marts):
    span = marts.mart_subscription_terms, marts.dim_subscription_plan, d("2024-02-09"), d("2024-02-11")
    by_cycle = _slices(measures.arr_trend(*span, by=["billing_cycle"]), "day", "total_arr_dkk")
    total = {r.day.isoformat(): r.total_arr_dkk for r in measures.arr_trend(*span, by=[]).collect()}
    assert total == {"2024-02-09": 65870, "2024-02-10": 65870, "2024-02-11": 35880}
    assert {day: sum(v for (at, _), v in by_cycle.items() if at == day) for day in total} == total
