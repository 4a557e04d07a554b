"""Past master data as dated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.plans.gold import PLAN_HISTORY_END

TRACKED = ("name", "status", "partner_tier", "region", "country", "currency", "is_deleted")


def distributor_history(distributors: DataFrame) -> DataFrame:
    """Versions of each distributor's master data, each valid over an unbroken run of snapshots.

    A version ends when a tracked column changes or the distributor is missing from a snapshot;
    a month for which no snapshot exists ends nothing. Of several rows of a distributor in one
    snapshot the latest update counts. Versions of the latest snapshot are open-ended."""
    order = F.struct("updated_at", "created_at", *TRACKED)
    states = distributors.where("dealer_id is not null").groupBy("dealer_id", "_snapshot_month").agg(F.max(order).alias("v"))
    months = distributors.select("_snapshot_month").distinct()  # a row per month
    every = Window.orderBy("_snapshot_month")
    months = months.select("_snapshot_month", F.row_number().over(every).alias("number"), F.lead("_snapshot_month").over(every).isNull().alias("latest"))
    states = states.join(F.broadcast(months), "_snapshot_month").select("dealer_id", "_snapshot_month", "number", "latest", F.struct(*[f"v.{c}" for c in TRACKED]).alias("v"))
    by_month = Window.partitionBy("dealer_id").orderBy("number")
    same = (F.lag("number").over(by_month) == F.col("number") - 1) & F.lag("v").over(by_month).eqNullSafe(F.col("v"))
    runs = states.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_month))
    versions = runs.groupBy("dealer_id", "run", "v").agg(F.min("_snapshot_month").alias("first"), F.max("_snapshot_month").alias("last"), F.max("latest").alias("latest"))
    until = F.when(F.col("latest"), F.lit(PLAN_HISTORY_END)).otherwise(F.last_day("last"))
    return versions.select(F.col("dealer_id").alias("distributor_id"), "v.*", F.col("first").alias("valid_from"), until.alias("valid_to"))
