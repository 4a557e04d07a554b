"""Reports on subscriptions and distributors over time against day-by-day counting in plain
Python, on random made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from builders import feed
from pyspark.sql import functions as F

from cadence.jobs import revenue
from cadence.jobs.common import warehouse as jobs_warehouse
from cadence.plans import measures
from cadence.plans import subscriptions as S
from cadence.plans.history import TRACKED, distributor_history
from cadence.plans.incremental import INVOICE_VERSION_ORDER, latest_versions

START, AS_OF = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
DAYS = [START + dt.timedelta(n) for n in range(366)]
MONTH_ENDS = [d for d in DAYS if (d + dt.timedelta(1)).day == 1]
UTC = dt.timezone.utc


def low(value):
    """Sorts NULL before everything else."""
    return (value is not None, value)


def noon(day):
    return day and dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def made():
    """Contracts, invoices, telemetry and billing events with repeats, NULLs and reversed dates."""
    pick = random.Random(11)
    day = lambda: pick.choice(DAYS)
    some = lambda value, share=0.1: None if pick.random() < share else value
    terms, invoices, usage, events = [], [], [], []
    for i in range(60):
        sub, vin = some(f"S{i // 2}", 0.05), some(f"V{pick.randrange(12)}")
        first = some(day(), 0.05)
        last = some((first or START) + dt.timedelta(pick.randrange(-5, 300)), 0.2)
        terms.append({"subscription_id": sub, "vin": vin, "plan": some(pick.choice(["basic", "pro"])), "start_date": first, "end_date": last, "updated_at": some(noon(day()), 0.3), "month": f"{day():%Y-%m}"})
    for i in range(240):
        first = some(day(), 0.05)
        filed = day()
        invoices.append({
            "invoice_id": some(f"I{i // 2}", 0.02), "subscription_id": some(f"S{pick.randrange(32)}", 0.05), "plan": some(pick.choice(["basic", "pro"])),
            "billing_cycle": pick.choice(["monthly", "quarterly", "yearly", "Monthly"]), "amount_dkk": some(pick.choice([0, 2990, 3290, 8490, 77]), 0.05), "status": pick.choice(["paid", " VOID ", "open", None]),
            "period_start": first, "period_end": some((first or START) + dt.timedelta(pick.choice([-3, 0, 29, 30, 31, 90])), 0.05),
            "issue_date": some(first, 0.05), "due_date": first and first + dt.timedelta(14), "paid_at": some(noon(day()), 0.5), "updated_at": some(noon(filed), 0.3), "month": f"{filed:%Y-%m}",
        })
    for i in range(500):
        usage.append({"event_id": f"E{i}", "vin": some(pick.choice(["V0", "V0", f"V{pick.randrange(14)}"]), 0.03), "event_time": some(noon(day()), 0.03), "received_at_utc": noon(day())})
    for i in range(80):
        events.append({"event_id": f"B{i}", "subscription_id": f"S{pick.randrange(32)}", "event_type": pick.choice(["subscription_renewed", "plan_changed", "subscription_cancelled"]), "occurred_at": noon(day())})
    return {"terms": [*terms, terms[3]], "invoices": [*invoices, invoices[3]], "usage": [*usage, usage[3]], "events": events}


@pytest.fixture(scope="module")
def tables(spark, made):
    names = {"terms": "subscription_terms", "invoices": "subscription_invoices", "usage": "telemetry_machine"}
    found = {key: feed(spark, name, made[key]) for key, name in names.items()}
    found["events"] = spark.createDataFrame([tuple(r.values()) for r in made["events"]], "event_id string, subscription_id string, event_type string, occurred_at timestamp")
    found["latest"] = latest_versions(found["invoices"], "invoice_id", INVOICE_VERSION_ORDER)
    return found


@pytest.fixture(scope="module")
def contracts(made):
    found = {}
    order = lambda r: (r["month"], low(r["updated_at"]), low(r["start_date"]), (r["end_date"] is None, r["end_date"] or START), low(r["plan"]), low(r["vin"]))
    for row in made["terms"]:
        if row["subscription_id"]:
            found[row["subscription_id"]] = max(found.get(row["subscription_id"], row), row, key=order)
    return found


def version_order(row):
    return [low(row[c]) for c in ("updated_at", "paid_at", "status", "subscription_id", "plan", "billing_cycle", "amount_dkk", "period_start", "period_end", "issue_date", "due_date", "month")]


def latest(rows):
    found = {}
    for row in rows:
        if row["invoice_id"]:
            found[row["invoice_id"]] = max(found.get(row["invoice_id"], row), row, key=version_order)
    return list(found.values())


def is_void(row):
    return (row["status"] or "").strip().lower() == "void"


def covers(row, day, first="start_date", last="end_date", open_end=True):
    return row[first] is not None and row[first] <= day and (open_end if row[last] is None else day <= row[last])


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_billing_audit_counts_days(made, tables, contracts):
    expected = []
    for sub, contract in contracts.items():
        billed = [r for r in latest(made["invoices"]) if r["subscription_id"] == sub and not is_void(r)]
        days = Counter()
        for day in DAYS:
            own, times = covers(contract, day), sum(covers(r, day, "period_start", "period_end", False) for r in billed)
            days.update({"own": own, "none": own and not times, "more": own and times > 1, "out": not own and times > 0})
        expected.append((sub, len(billed), days["own"], days["none"], days["more"], days["out"]))
    assert rows(S.billing_audit(tables["terms"], tables["latest"], AS_OF)) == sorted(expected, key=str)


def test_uncovered_usage_counts_each_event_once(made, tables, contracts):
    used = defaultdict(Counter)
    for row in {r["event_id"]: r for r in made["usage"]}.values():
        if row["vin"] and row["event_time"]:
            used[row["vin"]][row["event_time"].date()] += 1
    expected = []
    for vin, days in used.items():
        own = [c for c in contracts.values() if c["vin"] == vin]
        bare = sorted(day for day in days if not any(covers(c, day) for c in own))
        if bare:
            lapsed = max((c["end_date"] for c in own if c["end_date"] and c["end_date"] < bare[-1]), default=None)
            expected.append((vin, len(own), len(days), len(bare), sum(days[d] for d in bare), bare[0], bare[-1], lapsed))
    assert rows(S.uncovered_usage(tables["usage"], tables["terms"])) == sorted(expected, key=str)


def test_mrr_movements_add_up_to_the_total(made, tables):
    months = {"monthly": 1, "quarterly": 3, "yearly": 12}
    level = defaultdict(lambda: dict.fromkeys(MONTH_ENDS, 0))
    for row in latest(made["invoices"]):
        reversed_period = row["period_start"] and row["period_end"] and row["period_start"] >= row["period_end"]
        if row["subscription_id"] and row["amount_dkk"] in (0, 2990, 3290, 8490, 29990) and not reversed_period:
            for end in MONTH_ENDS:
                if covers(row, end, "period_start", "period_end", False):
                    level[row["subscription_id"]][end] += row["amount_dkk"] * 12 // months.get(row["billing_cycle"], 1)
    moves = defaultdict(list)
    for levels in level.values():
        had, ever = 0, False
        for end in MONTH_ENDS:
            now = levels[end]
            kind = "lost" if not now else "expansion" if now > had else "contraction"
            if had != now:
                moves[end, kind if had else "returned" if ever else "new"].append(now - had)
            had, ever = now, ever or now > 0
    got = {(r.month_end, r.movement): (r.subscriptions, r.change_dkk) for r in S.mrr_movements(tables["latest"], AS_OF).collect()}
    assert got == {key: (len(changes), pytest.approx(sum(changes) / 12)) for key, changes in moves.items()}
    for end in MONTH_ENDS:
        assert sum(change for (day, _), (_, change) in got.items() if day <= end) == pytest.approx(sum(levels[end] for levels in level.values()) / 12)


def test_open_invoices_use_only_what_was_known(made, tables):
    expected = defaultdict(lambda: [0, 0, 0])
    for end in MONTH_ENDS:
        known = [r for r in made["invoices"] if r["month"] <= f"{end:%Y-%m}" and (r["updated_at"] is None or r["updated_at"].date() <= end)]
        for row in latest(known):
            if row["issue_date"] and row["issue_date"] <= end and (row["paid_at"] is None or row["paid_at"].date() > end) and not is_void(row):
                total = expected[end, row["plan"]]
                total[0] += 1
                total[1] += row["amount_dkk"] or 0
                total[2] += bool(row["due_date"] and row["due_date"] < end)
    assert rows(S.open_invoices_as_known(tables["invoices"], AS_OF)) == sorted(((*key, *total) for key, total in expected.items()), key=str)


def test_cohorts_never_grow_and_keep_every_subscription(tables, contracts):
    expected = []
    started = [c for c in contracts.values() if c["start_date"] and c["start_date"] <= AS_OF]
    for month, plan in {(c["start_date"].replace(day=1), c["plan"]) for c in started}:
        own = [c for c in started if (c["start_date"].replace(day=1), c["plan"]) == (month, plan)]
        for k, end in enumerate(e for e in MONTH_ENDS if e >= month):
            active = sum(c["end_date"] is None or c["end_date"] >= end for c in own)
            expected.append((month, plan, k, len(own), active, active / len(own)))
    assert rows(S.cohort_retention(tables["terms"], AS_OF)) == sorted(expected, key=str)


def test_churn_attribution_looks_back_from_each_end(made, tables, contracts):
    used = defaultdict(set)
    for row in made["usage"]:
        if row["vin"] and row["event_time"]:
            used[row["vin"]].add(row["event_time"].date())
    expected = []
    for sub, c in contracts.items():
        end = c["end_date"]
        if not (c["start_date"] and end and c["start_date"] <= end < AS_OF):
            continue
        next_day, mine = end + dt.timedelta(1), [e for e in made["events"] if e["subscription_id"] == sub]
        count = lambda kind, mine=mine: sum(e["event_type"] == kind for e in mine)
        cancelled = min((e["occurred_at"] for e in mine if e["event_type"] == "subscription_cancelled"), default=None)
        late = [r for r in latest(made["invoices"]) if r["subscription_id"] == sub and not is_void(r) and r["due_date"] and r["due_date"] < end and (r["paid_at"] is None or r["paid_at"].date() > end)]
        days = [d for d in used[c["vin"]] if d <= end] if c["vin"] else []
        replaced = c["vin"] is not None and any(o["vin"] == c["vin"] and covers(o, next_day) for o in contracts.values())
        expected.append((
            sub, c["vin"], c["plan"], end, (end - c["start_date"]).days + 1, replaced, cancelled and cancelled.replace(tzinfo=None), count("subscription_renewed"), count("plan_changed"),
            len(late), max(days, default=None), sum(d > end - dt.timedelta(90) for d in days),
        ))
    assert rows(S.churn_attribution(tables["terms"], tables["events"], tables["latest"], tables["usage"], AS_OF)) == sorted(expected, key=str)


def test_distributor_versions_are_unbroken_runs(spark):
    pick, made = random.Random(5), []
    months = [dt.date(2024, m, 1) for m in (1, 2, 4, 5, 6, 8)]  # no snapshot in March and July
    for dealer in ["D1", "D2", "D3", None]:
        for month in months:
            for _ in range(pick.choice([0, 1, 1, 1, 2])):
                made.append((dealer, month, noon(pick.choice(DAYS)), pick.choice(["active", "active", None]), pick.choice([True, False, False, False])))
    made.append(("D4", months[-1], None, "active", False))
    table = spark.createDataFrame(made, "dealer_id string, _snapshot_month date, updated_at timestamp, status string, is_deleted boolean")
    table = table.selectExpr("*", "timestamp '2024-01-01' created_at", *[f"'x' {c}" for c in TRACKED if c not in ("status", "is_deleted")])
    expected = []
    for dealer in ["D1", "D2", "D3", "D4"]:
        state = {m: max((r[2:] for r in made if r[:2] == (dealer, m)), key=lambda r: [low(x) for x in r], default=None) for m in months}
        run = None
        for month in months:
            now = state[month] and state[month][1:]
            if run and run[0] == now:
                run[2] = month
            else:
                expected += [(dealer, *run)] if run else []
                run = [now, month, month] if now else None
        expected += [(dealer, *run)] if run else []
    last = lambda m: dt.date(2099, 12, 31) if m == months[-1] else (m + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
    expected = [(dealer, *state, first, last(end)) for dealer, state, first, end in expected]
    got = distributor_history(table)
    assert got.columns == ["distributor_id", *TRACKED, "valid_from", "valid_to"]
    assert rows(got.select("distributor_id", "status", "is_deleted", "valid_from", "valid_to")) == sorted(expected, key=str)


def valid(row):
    return row["amount_dkk"] in (None, 0, 2990, 3290, 8490, 29990) and not (row["period_start"] and row["period_end"] and row["period_start"] >= row["period_end"])


def test_deferred_revenue_balances(made, tables):
    rows_ = [r for r in latest(made["invoices"]) if valid(r) and not is_void(r) and None not in (r["amount_dkk"], r["period_start"], r["period_end"])]
    last_day = lambda d: next(e for e in MONTH_ENDS if e >= d)
    got = {(r.plan, r.month_end): r for r in S.deferred_revenue(tables["latest"], AS_OF).collect()}
    expected = 0
    for plan in {r["plan"] for r in rows_}:
        own = [r for r in rows_ if r["plan"] == plan]
        first = min(d for r in own for d in (r["period_start"], r["paid_at"] and r["paid_at"].date()) if d)
        for end in (e for e in MONTH_ENDS if e >= last_day(first)):
            earned = lambda r, day: r["amount_dkk"] * max((min(day, r["period_end"]) - r["period_start"]).days + 1, 0) / ((r["period_end"] - r["period_start"]).days + 1)
            paid = [r for r in own if r["paid_at"] and r["paid_at"].date() <= end]
            open_ = [r for r in own if not (r["paid_at"] and r["paid_at"].date() <= end)]
            before = end.replace(day=1) - dt.timedelta(1)
            row, expected = got[plan, end], expected + 1
            assert row.received_dkk == sum(r["amount_dkk"] for r in paid if r["paid_at"].date() > before)
            assert row.earned_dkk == pytest.approx(sum(earned(r, end) - earned(r, before) for r in own), abs=0.01)
            assert row.deferred_dkk == pytest.approx(sum(r["amount_dkk"] - earned(r, end) for r in paid), abs=0.01)
            assert row.accrued_dkk == pytest.approx(sum(earned(r, end) for r in open_), abs=0.01)
    assert len(got) == expected


def test_ownerships_share_payments_and_use(spark, made, tables):
    pick = random.Random(21)
    invoices = [r | {"vin": f"V{i % 6}"} for i, r in enumerate(latest(made["invoices"]))]
    sales = [(f"O{i}", pick.choice([None, *[f"V{k}" for k in range(6)]]), pick.choice(DAYS[::40]), pick.choice(["C1", "C2", None])) for i in range(40)]
    expected = []
    for vin in {s[1] for s in sales} - {None}:
        days = {}
        for order_id, _, day, customer in sorted((s for s in sales if s[1] == vin), key=lambda s: s[0]):
            days[day] = customer
        runs = [(day, c) for i, (day, c) in enumerate(sorted(days.items())) if not i or sorted(days.items())[i - 1][1] != c]
        for i, (day, customer) in enumerate(runs):
            end = runs[i + 1][0] - dt.timedelta(1) if i + 1 < len(runs) else dt.date(2099, 12, 31)
            paid = sum(r["amount_dkk"] or 0 for r in invoices if r["vin"] == vin and valid(r) and r["paid_at"] and day <= r["paid_at"].date() <= end)
            used = {r["event_time"].date() for r in made["usage"] if r["vin"] == vin and r["event_time"] and day <= r["event_time"].date() <= end}
            expected.append((vin, customer, day, end, paid, len(used)))
    sold = spark.createDataFrame(sales, "order_id string, vin string, contract_date date, customer_customer_external_id string")
    got = S.machine_ownership(sold, feed(spark, "subscription_invoices", invoices), tables["usage"])
    assert rows(got) == sorted(expected, key=str)


def test_dashboard_slices_add_up(spark, small):
    wh = jobs_warehouse(spark, small)
    days = dt.date(2024, 5, 30), dt.date(2024, 6, 2)
    board = revenue.arr_dashboard(spark, small, *days)
    assert board.count() == board.select("day", "plan", "billing_cycle").distinct().count()
    assert spark.table("marts.arr_dashboard").count() == board.count()
    total = lambda frame, column: frame.agg(F.sum(column)).first()[0] or 0
    first = {r.month: r.new_arr_dkk for r in measures.new_arr_first_invoice(wh.mart_invoices).collect()}
    for day in (days[0], dt.date(2024, 5, 31), days[1]):
        here = board.where(F.col("day") == F.lit(day))
        terms, plans = wh.mart_subscription_terms, wh.plan_versions
        assert total(here, "total_arr_dkk") == total(measures.total_arr(terms, plans, day), "total_arr_dkk")
        assert total(here, "new_arr_dkk") == total(measures.new_arr(terms, plans, day), "new_arr_dkk")
        assert total(here, "active_subscriptions") == total(measures.active_subscriptions(terms, day), "active_subscriptions")
        assert total(here, "invoiced_mrr_dkk") == pytest.approx(total(wh.daily_mrr(AS_OF).where(F.col("period_date") == F.lit(day)), "mrr_dkk"))
        assert total(here, "first_invoice_arr_dkk") == first.get(day.replace(day=1), 0)
