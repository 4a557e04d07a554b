"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.session import new_state_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(frame: DataFrame) -> DataFrame:
    """Write the rows as Parquet under ``spark.checkpoint.dir`` and read them back.

    What follows neither repeats the work nor depends on the executors that did it, and
    Spark knows the table's real size when it plans joins. The shuffle files behind the
    rows are given up as soon as they are written.
    """
    spark = frame.sparkSession
    path, before = new_state_dir(spark, "tables"), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
