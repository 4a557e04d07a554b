"""The country lookup: codes, aliases and spelled-out names mapped to a country name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.text import trim_ws
from cadence.sources.schemas import COUNTRY_DDL


def load_country_lookup(countries: DataFrame) -> DataFrame:
    """Trim stray white space from the names; codes stay exactly as given.

    No row is added, dropped or merged, so ``country_code`` stays unique.
    """
    return countries.select(F.col("country_code"), trim_ws("country_name").alias("country_name"))


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from its CSV seed: a header row and two text columns, which may hold
    quotes (doubled), line breaks and outer white space. Nothing is NULL, and ``""`` an empty
    text. A row of another form fails the job."""
    options = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST", "enforceSchema": False, "nullValue": "\0"}
    return spark.read.options(**options).schema(COUNTRY_DDL).csv(path)
