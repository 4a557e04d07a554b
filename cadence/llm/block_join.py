"""Compare two sides of a group with each other in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, other: DataFrame, group: list[str], size: int, other_size: int, own: str, against: str) -> DataFrame:
    """Each row's own block, once for each block of the other side."""
    blocks = [
        side.groupBy(*group).agg(F.ceil(F.count("*") / n).cast("int").alias(name))
        for side, n, name in ((rows, size, "own_blocks"), (other, other_size, "other_blocks"))
    ]
    dealt = rows.join(blocks[0].join(blocks[1], group), group)
    return dealt.withColumn(own, F.pmod(F.xxhash64("node"), "own_blocks").cast("int")).withColumn(
        against, F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    )


def block_pairs(left: DataFrame, right: DataFrame, group: list[str], left_size: int, right_size: int, tasks: int | None = None) -> DataFrame:
    """Arrays ``left`` and ``right`` of at most about the given numbers of rows, such that each
    row of one side meets each row of the other with the same ``group`` exactly once.

    Both sides have a column ``node``; their other columns must agree. A large group becomes
    many rows, which are dealt over the cluster, over ``tasks`` tasks if given, however small
    the blocks are; no pair of rows is ever a row itself.
    """
    values = F.struct(*[c for c in left.columns if c not in group])
    sides = _numbered(left, right, group, left_size, right_size, "i", "j").select(*group, "i", "j", values.alias("l"), F.lit(None).alias("r"))
    others = _numbered(right, left, group, right_size, left_size, "j", "i").select(*group, "i", "j", F.lit(None).alias("l"), values.alias("r"))
    rows = sides.unionByName(others)
    together = (rows.repartition(tasks, *group, "i", "j") if tasks else rows).groupBy(*group, "i", "j")
    return together.agg(F.collect_list("l").alias("left"), F.collect_list("r").alias("right")).select("left", "right")
