"""Hashed surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands for a NULL part when hashing a key: the common surrogate-key
#: convention, so keys equal those of warehouses that already use it.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``.

    Dates hash as ``yyyy-MM-dd`` and integers in plain decimal, which is how Spark
    casts them to string. A NULL part is written as :data:`NULL_KEY_TOKEN`.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TOKEN))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
