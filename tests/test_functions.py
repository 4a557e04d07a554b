"""Column expressions. Inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions import month_start_from_text, surrogate_key, trim_ws, utc_date, utc_hour
from cadence.functions.cycles import MRR_CYCLE_MONTHS, annual_factor, cycle_months
from cadence.functions.json import json_field_kind, json_field_text, json_is_object, with_field_texts
from cadence.plans.marts import mrr_units


def one(spark, expr, ddl="x string", value=None):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_surrogate_key_matches_md5_of_joined_text(spark):
    assert one(spark, surrogate_key(F.lit("a"), F.lit(1))) == "737c191aed52450b9c655083c9971bdd"
    assert one(spark, surrogate_key(F.lit(None).cast("string"))) == one(spark, F.md5(F.lit("_dbt_utils_surrogate_key_null_")))
    assert one(spark, surrogate_key(F.lit(dt.date(2024, 1, 2)))) == one(spark, F.md5(F.lit("2024-01-02")))


@pytest.mark.parametrize(
    ("text", "expected"),
    [("  a ", "a"), ("\ta ", "a"), ("　a b ", "a b"), ("", ""), (None, None), ("a", "a")],
)
def test_trim_strips_unicode_white_space(spark, text, expected):
    assert one(spark, trim_ws(F.col("x")), value=text) == expected


def test_month_text_parses_strictly(spark):
    assert one(spark, month_start_from_text(F.col("x")), value="2024-01") == dt.date(2024, 1, 1)
    assert one(spark, month_start_from_text(F.col("x")), value=None) is None
    for bad in ("202401", " 2024-01", "2024-13", "2024-1"):
        with pytest.raises(Exception, match="malformed"):
            one(spark, month_start_from_text(F.col("x")), value=bad)


def test_utc_date_and_hour_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        t = dt.datetime(2024, 6, 30, 23, 30, tzinfo=dt.timezone.utc)
        assert one(spark, utc_date(F.col("x")), "x timestamp", t) == dt.date(2024, 6, 30)
        hour = spark.createDataFrame([(t,)], "x timestamp").select(F.unix_micros(utc_hour(F.col("x"))).alias("r")).first().r
        assert hour == int(dt.datetime(2024, 6, 30, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    ("raw", "text", "kind_prefix"),
    [
        ('{"k": 12.50}', "12.50", "DECIMAL"),
        ('{"k": 12}', "12", "BIGINT"),
        ('{"k": "12"}', "12", "STRING"),
        ('{"k": [12]}', None, "ARRAY"),
        ('{"k": {"a": 1}}', None, "OBJECT"),
        ('{"k": null}', None, "VOID"),
        ('{"k": false}', "false", "BOOLEAN"),
        ('{"k": 1e3}', "1e3", "DOUBLE"),
        ('{"j": 1}', None, None),
        ('{"k": 12', None, None),
        ("[1]", None, None),
        (None, None, None),
    ],
)
def test_json_field_text(spark, raw, text, kind_prefix):
    assert one(spark, json_field_text(F.col("x"), "k"), value=raw) == text
    kind = one(spark, json_field_kind(F.col("x"), "k"), value=raw)
    assert (kind is None) if kind_prefix is None else kind.startswith(kind_prefix)


def test_json_is_object(spark):
    assert one(spark, json_is_object(F.col("x")), value='{"a": 1}') is True
    assert one(spark, json_is_object(F.col("x")), value="[1]") is False
    assert one(spark, json_is_object(F.col("x")), value="{bad") is False
    assert one(spark, json_is_object(F.col("x")), value=None) is None


def test_cycle_tables(spark):
    assert one(spark, cycle_months(F.col("x"), MRR_CYCLE_MONTHS, 1), value="quarterly") == 3
    assert one(spark, cycle_months(F.col("x"), MRR_CYCLE_MONTHS, 1), value="Quarterly") == 1
    assert one(spark, annual_factor(F.col("x")), value="Annual") == 1
    assert one(spark, annual_factor(F.col("x")), value="quarterly") == 12
    assert one(spark, mrr_units(F.lit(8490), F.col("x")), value="quarterly") == 8490 * 4


def test_spread_leaves_streams_and_split_inputs_alone(spark, small):
    from cadence.operators.shape import spread
    from cadence.sources.feeds import table_path
    from cadence.sources.schemas import FEEDS

    stream = spark.readStream.schema(FEEDS["subscription_invoices"].schema).parquet(table_path(small, "subscription_invoices"))
    assert spread(stream) is stream
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_field_texts_equal_those_of_single_fields(spark):
    # Payloads made up for the test, some of them broken on purpose.
    values = ['"a"', '""', "7", "-0", "12.50", "1e3", "true", "null", '{"k": 1}', "[1]", "01", "nul"]
    texts = [f'{{"k": {v}}}{end}' for v in values for end in ("", " ", " x", ", {}")] + [None, "", "[]", '{"k":1,"k":2}']
    rows = spark.createDataFrame([(t,) for t in texts], "raw string")
    found = with_field_texts(rows, "raw", ["k"], "text_").select("raw", "text_k", json_field_text("raw", "k").alias("single")).collect()
    assert [r.text_k for r in found] == [r.single for r in found]
    assert {r.raw: r.text_k for r in found}['{"k": 12.50}'] == "12.50"
