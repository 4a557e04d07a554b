"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, no-break spaces, ideographic
# spaces ...). Spark's own ``trim`` only strips the ASCII space.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

#: Text written in place of a missing contact or tax field.
NOT_AVAILABLE = "not available"


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def fill_missing(col: Column | str, value: str = NOT_AVAILABLE) -> Column:
    """Replace NULL with a filler text; an empty string stays empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(value))
