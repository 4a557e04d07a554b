"""The change-based daily totals equal expanding every interval day by day."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.operators.calendar import expand_days
from cadence.operators.intervals import daily_interval_totals

BASE = dt.date(2024, 1, 1)
LO, HI = dt.date(2024, 1, 5), dt.date(2024, 2, 10)

interval = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.integers(0, 60),
    st.one_of(st.none(), st.integers(-5, 60)),
    st.one_of(st.none(), st.integers(-1000, 100_000)),
)


def brute(rows):
    totals, counts = Counter(), Counter()
    has = Counter()
    for g, s, e, m in rows:
        start = BASE + dt.timedelta(days=s)
        end = HI if e is None else BASE + dt.timedelta(days=s + e)
        d = max(start, LO)
        while d <= min(end, HI):
            counts[(g, d)] += 1
            if m is not None:
                totals[(g, d)] += m
                has[(g, d)] += 1
            d += dt.timedelta(days=1)
    return {k: (totals[k] if has[k] else None, n) for k, n in counts.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, max_size=25))
def test_matches_day_by_day_expansion(spark, rows):
    data = [(g, BASE + dt.timedelta(days=s), None if e is None else BASE + dt.timedelta(days=s + e), m) for g, s, e, m in rows]
    df = spark.createDataFrame(data, "g string, s date, e date, m bigint")
    out = daily_interval_totals(df, F.col("s"), F.col("e"), ["g"], {"m": F.col("m")}, LO, HI)
    got = {(r.g, r.day): (r.m, r.rows) for r in out.collect()}
    assert got == brute(rows)


def test_expand_days_skips_inverted_and_open_intervals(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 3)), (dt.date(2024, 1, 5), dt.date(2024, 1, 4)), (dt.date(2024, 1, 1), None)],
        "s date, e date",
    )
    assert expand_days(df, F.col("s"), F.col("e"), "d").count() == 3


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["c1", "c2", None]), st.sampled_from(["d1", None]), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 30)),
    max_size=30,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_position_in_group_equals_sorted_numbering(spark, rows):
    from cadence.plans.gold import position_in_group

    data = [(c, d, None if day is None else BASE + dt.timedelta(days=day), f"o{i:03d}-{n}") for i, (c, d, day, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "c string, d string, day date, id string")
    got = {r.id: r.pos for r in position_in_group(df, ["c", "d"], "day", "id", "pos").collect()}
    expected = {}
    groups: dict = {}
    for c, d, day, oid in data:
        groups.setdefault((c, d), []).append((day is not None, day or BASE, oid))
    for members in groups.values():
        for i, (_, _, oid) in enumerate(sorted(members), start=1):
            expected[oid] = i
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 800), st.integers(-40, 500)), min_size=1, max_size=20), st.integers(0, 900))
def test_month_ends_in_matches_calendar(spark, spans, cap_days):
    from cadence.operators.calendar import month_ends_in

    cap = BASE + dt.timedelta(days=cap_days)
    data = [(BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)) for s, n in spans]
    df = spark.createDataFrame(data, "lo date, hi date")
    got = [r.e for r in df.select(month_ends_in(F.col("lo"), F.col("hi"), cap=F.lit(cap)).alias("e")).collect()]
    for (lo, hi), ends in zip(data, got):
        expected = []
        d = lo.replace(day=1)
        while d <= hi:
            nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            e = min(nxt - dt.timedelta(days=1), cap)
            if lo <= e <= hi:
                expected.append(e)
            d = nxt
        assert ends == expected
