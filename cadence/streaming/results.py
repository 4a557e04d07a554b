"""Folders that streaming jobs write to, readable before the first row arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def open_result(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> None:
    """Make sure the folder exists; rows already there stay."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_col).parquet(path)


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything written so far, none if no batch had rows."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
