"""Incremental maintenance of warehouse tables without a table format's MERGE.

* :func:`merge_latest` folds a batch into a keyed table, keeping the latest version of
  each key by a fixed rule, so merging is order-independent and idempotent.
* :func:`merge_into_partitions` does so in a partitioned table, rewriting only what changes.
* :func:`refresh_partitions` rewrites only the partitions a batch covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators.top import keep_first
from cadence.session import ensure_checkpoint_dir, store
from cadence.sources.sinks import overwrite_partitions, write_table

#: Rule deciding which version of an invoice wins: latest update, then latest payment,
#: then greatest status text (NULLs lowest).
INVOICE_VERSION_ORDER = ("updated_at", "paid_at", "status")


def version_order(df: DataFrame, key: str, order: Sequence[str]) -> list[Column]:
    """Greatest first by ``order`` (NULLs lowest), then by the remaining columns, so that the
    pick never depends on the order in which batches arrived."""
    rest = [c for c in df.columns if c != key and c not in order]
    return [F.col(c).desc_nulls_last() for c in [*order, *rest]]


def latest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the first by :func:`version_order`."""
    return keep_first(df.where(F.col(key).isNotNull()), [key], version_order(df, key, order))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def merge_latest(
    spark: SparkSession, target: str, batch: DataFrame, key: str, order: Sequence[str] = INVOICE_VERSION_ORDER
) -> DataFrame:
    """Merge ``batch`` into table ``target`` keyed by ``key``.

    The union of the current table and the batch is reduced to the latest version per
    key and checkpointed to the shared checkpoint folder, which cuts its lineage to
    the target so the target can then be replaced by it. Re-merging a batch leaves
    the table unchanged, and any batch order gives the same final table.
    """
    ensure_checkpoint_dir(spark)
    if table_exists(spark, target):
        current = spark.table(target)
        combined = current.unionByName(batch.select(*current.columns))
    else:
        combined = batch
    merged = latest_versions(combined, key, order).checkpoint(eager=True)
    return write_table(merged, target)


def merge_into_partitions(target: str, batch: DataFrame, key: str, partition_col: str, order: Sequence[str] = INVOICE_VERSION_ORDER) -> None:
    """Merge ``batch`` into ``target``, a table partitioned by a column of the rows themselves.

    Only partitions that lose or gain a version are rewritten, so the work follows the batch:
    re-sent rows mostly replace recent ones. A batch merged again changes nothing. Keys meet by
    shuffle: broadcasting those of every batch would pass them all through the driver."""
    columns, held = batch.columns, "__held"
    new = store(latest_versions(batch, key, order), "merged-batches")
    keys = new.select(key).hint("shuffle_hash")
    current = batch.sparkSession.table(target).select(*columns)
    # The keys alone tell which partitions hold earlier versions; only those are read in full.
    earlier = partition_values(current.select(key, partition_col).join(keys, key, "left_semi"), partition_col)
    rivals = current.where(F.col(partition_col).isin(earlier)).join(keys, key, "left_semi").select(*columns)
    versions = rivals.withColumn(held, F.lit(True)).unionByName(new.withColumn(held, F.lit(False)))
    # Of equal versions the one already held stays.
    place = F.row_number().over(Window.partitionBy(key).orderBy(*version_order(new, key, order), F.col(held).desc()))
    ranked = versions.withColumn("__best", place == 1)
    parts = partition_values(ranked.where(F.col(held) != F.col("__best")), partition_col)
    if parts:
        touched = F.col(partition_col).isin(parts)
        kept = current.where(touched).join(keys, key, "left_anti").select(*columns)
        rows = kept.unionByName(ranked.where(F.col("__best") & touched).select(*columns))
        overwrite_partitions(rows, target, partition_col, parts)


def refresh_partitions(table: str, rows: DataFrame, partition_col: str) -> DataFrame:
    """Rewrite only the partitions of ``table`` present in ``rows``."""
    return overwrite_partitions(rows, table, partition_col)


def partition_values(df: DataFrame, col: str) -> list:
    """The distinct values of a partition column, in order. Partition values are few
    (one per month), so they are brought to the driver to drive one batch each."""
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


BATCH_COL = "_batch"


def record_batch(spark: SparkSession, changes: str, batch: DataFrame, batch_id: str, *, first: bool = False) -> None:
    """Merge a batch into the change log ``changes`` under ``batch_id``.

    Each batch lands in its own partition and costs only its own size; recording the
    same batch again replaces that partition, so re-merging is a no-op. ``first``
    starts a new log (the whole table is replaced)."""
    rows = batch.withColumn(BATCH_COL, F.lit(batch_id))
    if first:
        write_table(rows, changes, BATCH_COL)
    else:
        overwrite_partitions(rows, changes, BATCH_COL)


def latest_from_changes(
    spark: SparkSession, changes: str, key: str, order: Sequence[str] = INVOICE_VERSION_ORDER
) -> DataFrame:
    """The merged state of a change log: the latest version per key over every
    recorded batch, whatever order the batches arrived in."""
    return latest_versions(spark.table(changes).drop(BATCH_COL), key, order)
