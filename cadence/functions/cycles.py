"""Billing-cycle tables.

The warehouse uses several cycle tables on purpose: the plan dimension, the daily MRR
spread and the ARR measures each follow their own business definition, so every
operator takes its table as a parameter and defaults to the one its definition uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Months per cycle for plan versions (exact, case-sensitive text; unknown -> 0).
PLAN_CYCLE_MONTHS: Mapping[str, int] = {"monthly": 1, "quarterly": 3, "yearly": 12}

#: Months per cycle when spreading invoices as MRR (exact text; unknown -> 1).
MRR_CYCLE_MONTHS: Mapping[str, int] = {"monthly": 1, "quarterly": 3, "yearly": 12}

#: Lower-cased cycles billed once a year in the ARR measures; every other cycle is
#: annualised by twelve, quarterly included.
ANNUAL_CYCLES: tuple[str, ...] = ("annual", "yearly")


def cycle_months(cycle: Column | str, table: Mapping[str, int], default: int) -> Column:
    """Number of months in a billing cycle looked up in ``table`` (exact text)."""
    c = F.col(cycle) if isinstance(cycle, str) else cycle
    expr = None
    for name, months in table.items():
        expr = (F.when(c == name, F.lit(months)) if expr is None else expr.when(c == name, F.lit(months)))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def annual_factor(cycle: Column | str, annual: tuple[str, ...] = ANNUAL_CYCLES) -> Column:
    """1 for cycles billed yearly (compared lower-cased), else 12."""
    c = F.col(cycle) if isinstance(cycle, str) else cycle
    return F.when(F.lower(c).isin(*annual), F.lit(1)).otherwise(F.lit(12))


#: Lower-cased cycle -> invoices per year, counting quarterly invoices four times.
#: Pass it as ``factors`` to the ARR measures for cycle-aware annualisation.
CYCLE_AWARE_ANNUAL_FACTORS: Mapping[str, int] = {
    "monthly": 12, "month": 12, "quarterly": 4, "quarter": 4, "annual": 1, "yearly": 1, "year": 1,
}


def annualise(amount: Column, cycle: Column | str, factors: Mapping[str, int] | None = None, default: int = 12) -> Column:
    """``amount`` times the number of invoices per year of its cycle.

    Without ``factors`` yearly cycles count once and every other cycle twelve times
    (:func:`annual_factor`); with a table such as :data:`CYCLE_AWARE_ANNUAL_FACTORS`
    the lower-cased cycle is looked up, unknown cycles counting ``default`` times."""
    if factors is None:
        return amount * annual_factor(cycle)
    c = F.lower(F.col(cycle) if isinstance(cycle, str) else cycle)
    expr = None
    for name, f in factors.items():
        expr = F.when(c == name, F.lit(f)) if expr is None else expr.when(c == name, F.lit(f))
    return amount * expr.otherwise(F.lit(default))
