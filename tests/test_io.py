"""Readers, writers and incremental loads, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadence.jobs import pipeline, warehouse
from cadence.plans.incremental import INVOICE_VERSION_ORDER, latest_versions, merge_latest
from cadence.sources.feeds import read_feed, register_feed, scan_json_feed
from cadence.sources.schemas import FEEDS


def test_json_feed_round_trip(spark, small, scratch):
    src = read_feed(spark, small, "subscription_invoices")
    folder = str(scratch / "lake" / "erp_invoices")
    src.write.mode("overwrite").partitionBy("month").json(folder)
    back = scan_json_feed(spark, folder, FEEDS["subscription_invoices"])
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    one_month = scan_json_feed(spark, folder, FEEDS["subscription_invoices"], glob="month=2024-06")
    assert one_month.count() == src.where("month = '2024-06'").count()
    assert set(one_month.columns) == set(src.columns)


def test_register_json_feed_with_partitions(spark, small, scratch):
    src = read_feed(spark, small, "subscription_events")
    folder = str(scratch / "lake" / "events")
    src.write.mode("overwrite").partitionBy("month").json(folder)
    name = register_feed(spark, "events_in_place", folder, FEEDS["subscription_events"], source="json", database="lake")
    assert spark.table(name).count() == src.count()
    register_feed(spark, "events_in_place", folder, FEEDS["subscription_events"], source="json", database="lake")
    assert spark.table(name).count() == src.count()


def test_register_feeds_counts_rows(spark, small):
    counts = {r.table_name: r.row_count for r in warehouse.register_feeds(spark, small, database="raw").collect()}
    assert counts["telemetry_machine"] == read_feed(spark, small, "telemetry_machine").count()
    assert len(counts) == 7


def test_read_feed_month_uses_filter_pushdown(spark, small):
    df = warehouse.read_feed_month(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,2024-06)]" in plan
    assert df.where("month <> '2024-06'").count() == 0


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_merge_is_idempotent_and_order_free(spark, small):
    raw = read_feed(spark, small, "subscription_invoices")
    months = sorted(r[0] for r in raw.select("month").distinct().collect())
    expected = latest_versions(raw, "invoice_id", INVOICE_VERSION_ORDER)
    for target, order in (("silver.merge_forward", months), ("silver.merge_backward", months[::-1])):
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        for m in order:
            merge_latest(spark, target, raw.where(F.col("month") == m), "invoice_id")
        merge_latest(spark, target, raw.where(F.col("month") == order[0]), "invoice_id")
        got = spark.table(target).select(*raw.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_upsert_job_equals_full_rebuild(spark, odd):
    got = pipeline.upsert_invoices(spark, odd)
    raw = read_feed(spark, odd, "subscription_invoices")
    expected = latest_versions(raw, "invoice_id", INVOICE_VERSION_ORDER)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.groupBy("invoice_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("job", ["land_distributors", "clean_sell_out", "parse_telemetry"])
def test_layer_jobs_replace_their_table(spark, small, job):
    first = getattr(warehouse, job)(spark, small).count()
    second = getattr(warehouse, job)(spark, small).count()
    assert first == second


def test_measures_on_published_marts_equal_derived(spark, small):
    from cadence.jobs.pipeline import published_warehouse
    from cadence.jobs.common import REPORT_DATE
    from cadence.plans import measures as K

    pipeline.publish_marts(spark, small)
    wh = published_warehouse(spark, small)
    derived = warehouse.warehouse(spark, small)
    got = K.total_arr(wh.mart_subscription_terms, wh.dim_subscription_plan, REPORT_DATE)
    expected = K.total_arr(derived.mart_subscription_terms, derived.dim_subscription_plan, REPORT_DATE)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert "marts.db" in " ".join(wh.mart_subscription_terms.inputFiles())


def test_change_log_is_idempotent_and_order_free(spark, odd):
    from cadence.plans.incremental import latest_from_changes, record_batch

    raw = read_feed(spark, odd, "subscription_invoices")
    months = sorted(r[0] for r in raw.select("month").distinct().collect())
    expected = latest_versions(raw, "invoice_id", INVOICE_VERSION_ORDER)
    for log, order in (("silver.log_forward", months), ("silver.log_backward", months[::-1])):
        for i, m in enumerate(order):
            record_batch(spark, log, raw.where(F.col("month") == m), m, first=i == 0)
        record_batch(spark, log, raw.where(F.col("month") == order[0]), order[0])
        got = latest_from_changes(spark, log, "invoice_id").select(*raw.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
