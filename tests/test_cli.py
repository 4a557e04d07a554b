"""The command-line runner finds every job."""

from __future__ import annotations

from cadence.__main__ import jobs


def test_every_job_is_runnable_by_name():
    found = jobs()
    for name in ("month_end_mrr_by_plan", "build_warehouse", "parse_telemetry", "dq_primary_key", "late_telemetry"):
        assert name in found
    assert all(callable(fn) for fn in found.values())
    assert "published_warehouse" not in found
