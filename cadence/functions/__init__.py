"""Column expressions shared by the warehouse layers (all built-in Spark functions)."""

from cadence.functions.cycles import (
    ANNUAL_CYCLES,
    MRR_CYCLE_MONTHS,
    PLAN_CYCLE_MONTHS,
    annual_factor,
    cycle_months,
)
from cadence.functions.dates import (
    month_end,
    month_start_from_text,
    utc_date,
    utc_hour,
    utc_month,
)
from cadence.functions.json import json_field_kind, json_field_text, json_is_object
from cadence.functions.keys import NULL_KEY_TOKEN, surrogate_key
from cadence.functions.text import fill_missing, trim_ws

__all__ = [
    "ANNUAL_CYCLES",
    "MRR_CYCLE_MONTHS",
    "NULL_KEY_TOKEN",
    "PLAN_CYCLE_MONTHS",
    "annual_factor",
    "cycle_months",
    "fill_missing",
    "json_field_kind",
    "json_field_text",
    "json_is_object",
    "month_end",
    "month_start_from_text",
    "surrogate_key",
    "trim_ws",
    "utc_date",
    "utc_hour",
    "utc_month",
]
