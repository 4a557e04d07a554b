"""Generic DataFrame -> DataFrame operators used by the warehouse layers."""

from cadence.operators.calendar import date_spine, expand_days, month_ends_in
from cadence.operators.intervals import daily_interval_totals
from cadence.operators.joins import left_join_lookup, sized_broadcast
from cadence.operators.shape import clean_strings, flag_rules, flatten, spread
from cadence.operators.top import keep_first, latest_snapshot
from cadence.operators.profile import column_counts

__all__ = [
    "clean_strings",
    "column_counts",
    "daily_interval_totals",
    "date_spine",
    "expand_days",
    "flag_rules",
    "flatten",
    "keep_first",
    "latest_snapshot",
    "left_join_lookup",
    "month_ends_in",
    "sized_broadcast",
    "spread",
]
