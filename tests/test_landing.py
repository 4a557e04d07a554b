"""Feeds as JSON lines and CSV: nothing is lost, and what does not fit stops the job."""

from __future__ import annotations

import pytest

from cadence.sources.feeds import read_landed_feed, scan_json_feed
from cadence.sources.schemas import FEEDS

EVENTS = FEEDS["subscription_events"]


@pytest.fixture()
def folder(tmp_path):
    def write(*lines: str, part: str = "month=2024-01"):
        (tmp_path / part).mkdir(exist_ok=True)
        (tmp_path / part / "part.json").write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path)

    return write


def test_values_survive(spark, folder):
    line = r'{"event_id":" a\n\"b\" é🙂 ","occurred_at":"2024-01-05T10:11:12.123456Z","attributes":{"plan":null}}'
    rows = scan_json_feed(spark, folder(line, "", "  ", '{"attributes":null}'), EVENTS).selectExpr("event_id", "unix_micros(occurred_at) at", "attributes", "month").collect()
    assert [r.event_id for r in rows] == [' a\n"b" é🙂 ', None]
    assert rows[0].at == 1704449472123456
    assert (rows[0].attributes is None, rows[1].attributes is None) == (False, True)
    assert {r.month for r in rows} == {"2024-01"}


def test_large_integers_survive(spark, folder):
    root = folder('{"amount_dkk":9223372036854775807}', part="month=007")
    row = scan_json_feed(spark, root, FEEDS["subscription_invoices"]).first()
    assert (row.amount_dkk, row.month) == (2**63 - 1, "007")


# Made-up lines, each broken in its own way.
@pytest.mark.parametrize(
    "line",
    [
        '{"event_id":"a"', '{"event_id":"a"} more', '{"event_id":"a"}}', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"}],[{}', "7", "null", "[]", "{'event_id':'a'}",
        '{"occurred_at":"yesterday"}', '{"attributes":"basic"}', '{"attributes":{"plan":"a"}, "occurred_at":"2024-02-31T00:00:00Z"}',
    ],
)
def test_lines_that_do_not_fit_stop_the_job(spark, folder, line):
    with pytest.raises(Exception, match="(?i)malformed|not one JSON object|cannot|parse"):
        scan_json_feed(spark, folder('{"event_id":"fine"}', line), EVENTS).collect()


@pytest.mark.parametrize("line", ['{"amount_dkk":"2990"}', '{"amount_dkk":29.5}', '{"amount_dkk":9223372036854775808}', '{"period_start":"2024-13-01"}'])
def test_values_of_another_type_stop_the_job(spark, folder, line):
    with pytest.raises(Exception, match="(?i)malformed|cannot|parse"):
        scan_json_feed(spark, folder(line), FEEDS["subscription_invoices"]).collect()


def test_a_feed_without_files_has_no_rows(spark, tmp_path):
    found = scan_json_feed(spark, str(tmp_path), EVENTS)
    assert (found.count(), found.columns) == (0, EVENTS.schema.names)


def test_the_lookup_keeps_quotes_breaks_and_spaces(spark, tmp_path):
    place = tmp_path / FEEDS["dim_country"].folder
    place.mkdir(parents=True)
    (place / "countries.csv").write_text('country_code,country_name\nDK, Denmark\n"X""Y","two\nlines"\nZZ,\n""," "\n', encoding="utf-8")
    rows = read_landed_feed(spark, str(tmp_path), "dim_country").collect()
    assert [tuple(r) for r in rows] == [("DK", " Denmark"), ('X"Y', "two\nlines"), ("ZZ", None), ("", " ")]
