"""Readers for the raw feeds.

Two layouts are supported:

* a table root holding one Parquet dataset per feed (``<root>/<name>.parquet``), as
  the landing zone hands them over;
* a lake of newline-delimited JSON files in ``key=value`` partition folders, read in
  place with a declared schema (:func:`scan_json_feed`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cadence.functions.json import STRICT
from cadence.sources.lookup import read_country_csv
from cadence.sources.schemas import FEEDS, FeedSpec


def table_path(root: str, name: str) -> str:
    """Location of a feed's Parquet dataset under a table root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed from a table root with its declared schema."""
    spec = FEEDS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


def scan_json_feed(spark: SparkSession, root: str, spec: FeedSpec, *, glob: str | None = None) -> DataFrame:
    """Read a newline-delimited JSON feed stored in ``key=value`` folders under ``root``.

    The declared schema holds for fields and folder values alike, so ``2024-01`` stays text. A
    line that is not one JSON object, or that holds a value of another type than declared, makes
    the job fail instead of losing a field (a number for a time counts as seconds since 1970). Blank lines are skipped, and a folder without
    files gives no rows. ``glob`` (for example ``"month=2024-0*"``) narrows the folders read.
    """
    path = f"{root.rstrip('/')}/{glob}" if glob else root
    reader = spark.read.option("basePath", root)
    folders = [name for name in reader.text(path).columns if name != "value"]
    record = StructType([f for f in spec.schema if f.name not in folders])
    if folders:
        typed = StructType([StructField("value", StringType()), *[spec.schema[name] for name in folders]])
        reader = reader.schema(typed)
    # The parser stops after the first value of a text. As the first of two elements a line
    # must be whole, or the second one is not found.
    options = {**STRICT, "mode": "FAILFAST", "enableDateTimeParsingFallback": "false"}
    pair = F.from_json(F.concat(F.lit("["), "value", F.lit(", {}]")), ArrayType(record), options)
    lines = reader.text(path).where(F.trim("value") != "").select(*folders, F.explode(F.array(pair)).alias("pair"))
    whole = (F.size("pair") == 2) & F.col("pair")[0].isNotNull()
    broken = F.raise_error(F.lit(f"A line of {spec.name} is not one JSON object")).cast(ArrayType(record))
    rows = lines.select(*folders, F.inline(F.when(whole, F.slice("pair", 1, 1)).otherwise(broken)))
    return rows.select(*spec.schema.names)


def read_landed_feed(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """Read one feed as it arrives, from its landing folder under ``lake``: the country lookup
    from CSV, the others from JSON."""
    spec = FEEDS[name]
    folder = f"{lake.rstrip('/')}/{spec.folder}"
    return read_country_csv(spark, folder) if name == "dim_country" else scan_json_feed(spark, folder, spec)


def read_feed_partition(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows of one partition value; on a partitioned layout this becomes a partition
    filter so only that folder is listed and read."""
    return df.where(F.col(key) == F.lit(value))


def register_feed(
    spark: SparkSession,
    name: str,
    location: str,
    spec: FeedSpec,
    *,
    source: str = "parquet",
    database: str | None = None,
) -> str:
    """Expose a feed as a named external table over its files, without copying.

    Registering again replaces the entry (the files are never touched). Partitioned
    layouts get their partitions discovered so every folder is visible.
    """
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    partitioned = bool(spec.partition_columns) and not location.endswith(f".{source}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    ddl = f"CREATE TABLE {qualified} ({columns}) USING {source}"
    if partitioned:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_columns) + ")"
    location_literal = location.replace("'", "\\'")
    spark.sql(f"{ddl} LOCATION '{location_literal}'")
    if partitioned:
        spark.catalog.recoverPartitions(qualified)
    return qualified
