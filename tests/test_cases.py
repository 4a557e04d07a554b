"""Hand-computed cases for the warehouse rules. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import d, dealer, invoice, order, terms, warehouse

from cadence.plans import measures as K
from cadence.plans.marts import mart_daily_mrr


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_customer_attributes_come_from_latest_date_only(spark):
    wh = warehouse(spark, sell_out=[order("O1", "C1", "D1", "2024-01-10", email="a@x"), order("O2", "C1", "D1", "2024-03-10")])
    assert rows(wh.dim_customer, "customer_external_id", "contact_email") == [("C1", None)]
    assert rows(wh.dim_customer_backfilled, "customer_external_id", "contact_email") == [("C1", "a@x")]


def test_customer_email_on_latest_date_is_kept(spark):
    wh = warehouse(spark, sell_out=[order("O1", "C1", "D1", "2024-03-10", email="b@x"), order("O2", "C1", "D1", "2024-03-10")])
    assert rows(wh.dim_customer, "contact_email") == [("b@x",)]


def test_distributor_countries_map_upper_trimmed_values(spark):
    wh = warehouse(spark, distributors=[
        dealer("D1", "2024-01", country=" dk ", billing_country="UK"),
        dealer("D2", "2024-01", country="Czech", billing_country="ZZ"),
    ])
    got = rows(wh.silver_distributors, "dealer_id", "country", "billing_address_country_code")
    assert got == [("D1", "Denmark", "United Kingdom"), ("D2", "Czech", "ZZ")]


def test_sell_out_dealer_country_maps_untrimmed_exact_value(spark):
    rows_in = []
    for i, c in enumerate([" dk ", "UK", "Czech", "ZZ"]):
        o = order(f"O{i}", "C1", "D1", "2024-01-10")
        o["dealer"]["country"] = c
        rows_in.append(o)
    wh = warehouse(spark, sell_out=rows_in)
    assert rows(wh.silver_sell_out, "order_id", "dealer_country") == [
        ("O0", "dk"), ("O1", "United Kingdom"), ("O2", "Czech Republic"), ("O3", "ZZ")
    ]


def test_distributor_dedup_keeps_latest_update_and_raw_keys(spark):
    wh = warehouse(spark, distributors=[
        dealer("D1", "2024-01", updated="2024-01-01T00:00:00", name="jan1"),
        dealer("D1", "2024-01", updated="2024-01-02T00:00:00", name="jan2"),
        dealer("D1", "2024-01", updated=None, name="null"),
        dealer(" D1", "2024-01", name="padded"),
        dealer(None, "2024-01", name="none"),
    ])
    assert rows(wh.silver_distributors, "dealer_id", "name") == [("D1", "jan2"), ("D1", "padded"), (None, "none")]


def test_invoice_flags(spark):
    wh = warehouse(spark, subscription_invoices=[
        invoice("I1", "S1", "2024-01-01", "2024-01-31", 2990),
        invoice("I2", "S1", "2024-02-01", "2024-02-29", 1234),
        invoice("I3", "S1", "2024-03-01", "2024-03-31", None),
        invoice("I4", "S1", "2024-04-01", "2024-04-01", 2990),
    ])
    assert rows(wh.silver_invoices, "invoice_id", "amount_check", "period_check", "valid_subscription_invoice") == [
        ("I1", "correct amount", "valid period", True),
        ("I2", "incorrect amount", "valid period", False),
        ("I3", "correct amount", "valid period", True),
        ("I4", "correct amount", "invalid period", False),
    ]


def test_payload_fields_keep_written_numbers(spark):
    base = {"event_id": "E", "day": d("2024-01-01"), "year": 2024}
    payloads = ['{"duration_min": 12}', '{"duration_min": [1]}', "{bad", '{"duration_min": 12.50, "method": true}', None]
    wh = warehouse(spark, telemetry_machine=[{**base, "event_id": f"E{i}", "payload_raw": p} for i, p in enumerate(payloads)])
    assert rows(wh.silver_telemetry, "event_id", "payload_duration_min", "payload_method", "vin") == [
        ("E0", "12", None, "not available"),
        ("E1", None, None, "not available"),
        ("E2", None, None, "not available"),
        ("E3", "12.50", "true", "not available"),
        ("E4", None, None, "not available"),
    ]


def test_orders_credited_to_primary_distributor(spark):
    wh = warehouse(spark, sell_out=[
        order("O1", "C1", "D1", "2024-01-01"), order("O2", "C1", "D1", "2024-02-01"), order("O3", "C1", "D2", "2024-03-01"),
        order("P1", "C2", "D1", "2024-01-01"), order("P2", "C2", "D2", "2024-02-01"),
    ])
    assert rows(wh.fact_sell_out, "order_id", "distributor_number", "distributor_id") == [
        ("O1", 1, "D1"), ("O2", 2, "D1"), ("O3", 1, "D1"), ("P1", 1, "D2"), ("P2", 1, "D2"),
    ]


def test_position_counts_across_days_and_null_customers(spark):
    wh = warehouse(spark, sell_out=[
        order("A", None, "D1", "2024-01-02"), order("B", None, "D1", "2024-01-01"), order("C", None, "D1", "2024-01-02"),
        order("D", None, "D1", None),
    ])
    assert rows(wh.fact_sell_out, "order_id", "distributor_number") == [("A", 3), ("B", 2), ("C", 4), ("D", 1)]


def test_sell_out_mart_distributor_absent_from_latest_snapshot(spark):
    wh = warehouse(
        spark,
        sell_out=[order("O1", "C1", "D9", "2024-01-01")],
        distributors=[dealer("D9", "2024-01"), dealer("D1", "2024-02")],
    )
    assert rows(wh.mart_sell_out, "order_id", "distributor_id") == [("O1", None)]


def test_product_key_ignores_currency(spark):
    wh = warehouse(spark, sell_out=[order("O1", "C1", "D1", "2024-01-01"), order("O2", "C1", "D1", "2024-01-02", currency="EUR")])
    keys = rows(wh.dim_product_type, "product_type_key")
    assert len(keys) == 2 and keys[0] == keys[1]
    assert wh.mart_sell_out.count() == 4


def test_orphan_invoice_kept_with_null_key(spark):
    wh = warehouse(spark, subscription_invoices=[invoice("I1", "S9", "2024-01-01", "2024-01-31", 2990)])
    assert rows(wh.fact_invoice, "invoice_id", "subscription_key") == [("I1", None)]


def test_plan_history_opens_first_and_last_versions(spark):
    inv = [invoice(f"A{m}", "S1", f"2022-0{m}-01", f"2022-0{m}-28", 2990) for m in (1, 2, 3)]
    inv += [invoice(f"B{m}", "S1", f"2022-0{m}-01", f"2022-0{m}-28", 3290) for m in (4, 5)]
    wh = warehouse(spark, subscription_invoices=inv)
    assert rows(wh.dim_subscription_plan, "amount_dkk", "valid_from", "valid_to", "billing_cycle_number") == [
        (2990, d("2020-01-01"), d("2022-03-31"), 1), (3290, d("2022-04-01"), d("2099-12-31"), 1)
    ]


def test_plan_history_price_going_back_and_forth(spark):
    inv = [
        invoice("A1", "S1", "2022-01-01", "2022-01-28", 2990),
        invoice("B2", "S1", "2022-02-01", "2022-02-28", 3290),
        invoice("A3", "S1", "2022-03-01", "2022-03-28", 2990),
    ]
    wh = warehouse(spark, subscription_invoices=inv)
    assert rows(wh.dim_subscription_plan, "amount_dkk", "valid_from", "valid_to") == [
        (2990, d("2020-01-01"), d("2022-03-31")), (3290, d("2022-02-01"), d("2099-12-31"))
    ]


def test_resold_machine_doubles_invoice_unless_latest_owner(spark):
    wh = warehouse(
        spark,
        sell_out=[order("O1", "C1", "D1", "2024-01-01", vin="V1"), order("O2", "C2", "D1", "2024-02-01", vin="V1")],
        subscription_invoices=[invoice("I1", "S1", "2024-03-01", "2024-03-31", 2990, vin="V1")],
        subscription_terms=[terms("S1", "2024-03-01")],
    )
    assert wh.mart_invoices.count() == 2
    assert wh.mart_invoices_latest_owner.count() == 1


def test_shared_zero_amount_duplicates_unless_strict(spark):
    inv = [
        invoice("I1", "S1", "2024-01-01", "2024-01-31", 0, plan="trial", cycle="monthly"),
        invoice("I2", "S2", "2024-01-01", "2024-12-31", 0, plan="trial", cycle="yearly"),
    ]
    wh = warehouse(spark, subscription_invoices=inv)
    assert wh.mart_invoices.count() == 4
    assert wh.mart_invoices_strict_plan.count() == 2


def test_contract_priced_by_first_valid_invoice(spark):
    wh = warehouse(
        spark,
        subscription_invoices=[
            invoice("I1", "S1", "2024-01-01", "2024-01-31", 0),
            invoice("I2", "S1", "2024-02-01", "2024-02-29", 2990),
        ],
        subscription_terms=[terms("S1", "2024-01-01")],
    )
    assert rows(wh.mart_subscription_terms, "plan_amount_dkk") == [(0,)]


def test_terms_as_of_picks_version_filed_by_month(spark):
    wh = warehouse(spark, subscription_terms=[
        terms("S1", "2024-01-01", status="active", month="2024-01"),
        terms("S1", "2024-01-01", status="cancelled", month="2024-03"),
    ])
    got = K.terms_as_of(wh.silver_subscription_terms, dt.date(2024, 2, 15))
    assert rows(got, "subscription_id", "status") == [("S1", "active")]
    assert K.terms_as_of(wh.silver_subscription_terms, dt.date(2024, 2, 15), mode="same_month").count() == 0
    march = K.terms_as_of(wh.silver_subscription_terms, dt.date(2024, 3, 15), mode="same_month")
    assert rows(march, "status") == [("cancelled",)]


def test_quarterly_invoice_spreads_monthly_amount(spark):
    wh = warehouse(spark, subscription_invoices=[invoice("I1", "S1", "2024-01-01", "2024-03-31", 8490, cycle="quarterly")])
    daily = mart_daily_mrr(wh.mart_invoices, dt.date(2024, 12, 31))
    assert daily.count() == 91
    assert {r.mrr_dkk for r in daily.collect()} == {2830.0}
    assert mart_daily_mrr(wh.mart_invoices, dt.date(2024, 2, 15)).count() == 46
    assert rows(K.arr_from_invoices(wh.mart_invoices), "arr_dkk") == [(101_880,)]


def test_shared_boundary_day_counts_twice_and_bad_periods_drop(spark):
    wh = warehouse(spark, subscription_invoices=[
        invoice("I1", "S1", "2024-01-01", "2024-02-01", 2990),
        invoice("I2", "S1", "2024-02-01", "2024-03-01", 2990),
        invoice("I3", "S1", "2025-02-01", "2025-03-01", 2990),
        invoice("I4", "S1", "2024-05-01", None, 2990),
    ])
    daily = mart_daily_mrr(wh.mart_invoices, dt.date(2024, 12, 31))
    assert daily.where("period_date = date'2024-02-01'").count() == 2
    assert daily.count() == 32 + 30
    total = K.daily_mrr_total(wh.mart_invoices, dt.date(2024, 12, 31))
    assert rows(total.where("period_date = date'2024-02-01'"), "mrr_dkk", "invoice_rows") == [(5980.0, 2)]


def test_ledger_uses_list_price_not_discount(spark):
    wh = warehouse(spark, sell_out=[order("O1", "C1", "D1", "2024-01-01", price=100_000, discount="10")])
    assert rows(wh.mart_total_revenue, "revenue_dkk", "revenue_source") == [(100_000, "sell_out")]


def test_cancelled_contract_leaves_snapshot_but_counts_point_in_time(spark):
    wh = warehouse(
        spark,
        subscription_invoices=[invoice("I1", "S1", "2024-01-01", "2024-01-31", 2990)],
        subscription_terms=[terms("S1", "2024-01-01", "2024-12-31", status="Cancelled")],
    )
    snap = K.arr_month_end_snapshot(wh.mart_subscription_terms, wh.dim_subscription_plan, dt.date(2024, 12, 31))
    assert snap.count() == 0
    total = K.total_arr(wh.mart_subscription_terms, wh.dim_subscription_plan, dt.date(2024, 6, 30))
    assert rows(total, "plan", "total_arr_dkk") == [("basic", 2990 * 12)]


def test_several_prices_on_a_date_fail_the_lookup_measure(spark):
    wh = warehouse(
        spark,
        subscription_invoices=[
            invoice("I1", "S1", "2024-01-01", "2024-01-31", 2990, currency="DKK"),
            invoice("I2", "S1", "2024-01-01", "2024-01-31", 3290, currency="EUR"),
        ],
        subscription_terms=[terms("S1", "2024-01-01")],
    )
    with pytest.raises(Exception, match="several prices"):
        K.total_arr_by_lookup(wh.mart_subscription_terms, wh.dim_subscription_plan, dt.date(2024, 1, 15)).collect()
    one_price = K.total_arr_by_lookup(wh.mart_subscription_terms, wh.dim_subscription_plan, dt.date(2024, 6, 30))
    assert rows(one_price, "plan", "total_arr_dkk") == [("basic", 3290 * 12)]


def test_arr_trend_equals_point_in_time_each_day(spark):
    wh = warehouse(
        spark,
        subscription_invoices=[invoice("I1", "S1", "2024-01-01", "2024-01-31", 2990), invoice("I2", "S2", "2024-01-01", "2024-12-31", 29990, cycle="yearly", vin="V2")],
        subscription_terms=[terms("S1", "2024-01-01", "2024-03-15"), terms("S2", "2024-02-10", cycle="yearly", vin="V2")],
    )
    trend = K.arr_trend(wh.mart_subscription_terms, wh.dim_subscription_plan, dt.date(2024, 1, 1), dt.date(2024, 4, 30))
    for day in (dt.date(2024, 1, 1), dt.date(2024, 2, 10), dt.date(2024, 3, 15), dt.date(2024, 3, 16), dt.date(2024, 4, 30)):
        expected = rows(K.total_arr(wh.mart_subscription_terms, wh.dim_subscription_plan, day), "plan", "total_arr_dkk")
        got = rows(trend.where(f"day = date'{day}'"), "plan", "total_arr_dkk")
        assert got == expected, day


def test_year_grain_takes_the_closing_day(spark):
    wh = warehouse(spark, subscription_invoices=[
        invoice("I1", "S1", "2023-12-01", "2023-12-31", 2990),
        invoice("I2", "S1", "2024-01-01", "2024-12-31", 29990, cycle="yearly"),
    ])
    years = K.period_end_mrr(wh.mart_invoices, dt.date(2024, 6, 30), grain="year")
    assert rows(years, "year", "period_end_date", "mrr_dkk") == [
        (d("2023-01-01"), d("2023-12-31"), 2990.0), (d("2024-01-01"), d("2024-06-30"), 29990 / 12)
    ]


def test_measures_slice_by_other_columns(spark):
    wh = warehouse(
        spark,
        subscription_invoices=[invoice("I1", "S1", "2024-01-01", "2024-01-31", 2990)],
        subscription_terms=[terms("S1", "2024-01-01"), terms("S2", "2024-01-01", cycle="yearly", vin="V2")],
    )
    got = K.active_subscriptions(wh.mart_subscription_terms, dt.date(2024, 6, 30), by=("plan", "billing_cycle"))
    assert rows(got, "plan", "billing_cycle", "active_subscriptions") == [("basic", "monthly", 1), ("basic", "yearly", 1)]


def test_cycle_aware_table_annualises_quarterly_by_four(spark):
    from cadence.functions.cycles import CYCLE_AWARE_ANNUAL_FACTORS

    wh = warehouse(spark, subscription_invoices=[invoice("I1", "S1", "2024-01-01", "2024-03-31", 8490, cycle="quarterly")])
    assert rows(K.arr_from_invoices(wh.mart_invoices), "arr_dkk") == [(101_880,)]
    assert rows(K.arr_from_invoices(wh.mart_invoices, factors=CYCLE_AWARE_ANNUAL_FACTORS), "arr_dkk") == [(33_960,)]
