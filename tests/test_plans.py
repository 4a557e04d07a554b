"""Plan shape: no nested-loop or Cartesian joins, no Python UDFs, pre-shuffle top-1,
and results that do not depend on the number of partitions."""

from __future__ import annotations

import re

import pytest

import builders
from cadence.jobs import operations, quality, revenue, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "daily_mrr_total": revenue.daily_mrr_total,
    "arr_month_end_snapshot": revenue.arr_month_end_snapshot,
    "arr_trend": revenue.arr_trend,
    "period_end_mrr": revenue.period_end_mrr,
    "mart_invoices": warehouse.mart_invoices,
    "mart_telemetry": warehouse.mart_telemetry,
    "parse_telemetry_model": lambda s, r: warehouse.warehouse(s, r).silver_telemetry,
    "dq_type_conformance": quality.dq_type_conformance,
    "dedup_telemetry_events": operations.dedup_telemetry_events,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_nested_loop_joins_or_python(spark, small, name):
    plan = plan_of(JOBS[name](spark, small))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, bad


def test_top_one_is_limited_before_the_shuffle(spark, small):
    plan = plan_of(operations.dedup_telemetry_events(spark, small))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, small):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = warehouse.fact_sell_out(spark, small).repartition(int(n))
            out.append(sorted(tuple(r) for r in df.select("order_id", "distributor_number", "distributor_id").collect()))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_invoice_validity_reaches_the_scan(spark, small):
    plan = plan_of(revenue.month_end_mrr_by_plan(spark, small))
    assert "PushedFilters: [Or(IsNull(amount_dkk),In(amount_dkk," in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(operations.late_telemetry(spark, small))
    assert "ReadSchema: struct<event_time:timestamp,received_at_utc:timestamp,day:date>" in plan


@pytest.mark.parametrize("job", [warehouse.mart_invoices, warehouse.mart_subscription_terms, revenue.total_arr, revenue.arr_month_end_snapshot])
def test_facts_are_not_shuffled_to_meet_plans(spark, small, job):
    """Also where Spark would not broadcast on its own."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert not re.findall(r"SortMergeJoin \[[^\]]*plan.*", plan)
