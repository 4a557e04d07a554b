"""Structs, strings and calendars reshaped by the general operators. Rows are made up."""

from __future__ import annotations

import datetime as dt

from cadence.operators.calendar import date_spine
from cadence.operators.shape import clean_strings, flatten


def test_flatten_names_nested_fields_by_their_path(spark):
    rows = spark.createDataFrame([(1, ("a", ("p",))), (2, None)], "id int, who struct<name: string, contact: struct<phone: string>>")
    flat = flatten(rows, ["who"])
    assert flat.columns == ["id", "who_name", "who_contact_phone"]
    assert sorted(map(tuple, flat.collect())) == [(1, "a", "p"), (2, None, None)]


def test_clean_strings_trims_and_fills_only_nulls(spark):
    rows = spark.createDataFrame([(" x ", None, " y "), (None, "  ", None)], "a string, b string, c string")
    found = clean_strings(rows, trim=["a"], fill={"b": "none"}).collect()
    assert [tuple(r) for r in found] == [("x", "none", " y "), (None, "", None)]


def test_date_spine_includes_both_ends(spark):
    days = [r.d for r in date_spine(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).collect()]
    assert days == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
