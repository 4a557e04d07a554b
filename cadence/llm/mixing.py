"""Mix sources to target weights.

Each source's share of tokens is raised to an exponent between 0 (all sources alike) and 1
(shares as they are), and the exponent is bisected until the mix meets its target. The
weights become a number of passes over each source. A pass goes through the source's blocks
in an order of its own, and the last pass ends where the budget does. Everything is computed
with DataFrame functions; the driver sees only sums over sources.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.operators.joins import sized_broadcast

#: Blocks per source. Running totals go over blocks, and over the documents of one block.
BLOCKS = 1024
#: Exponents tried in one job: five halvings of the interval. Rounds of them.
TRIED, ROUNDS = 31, 6


def word_count(text: Column) -> Column:
    """Words between white space, at least 1, so that every document weighs something."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("long")


def _repeats(total: float, share: float, exponent: float, powers: float, budget: float | None, largest: float) -> float:
    """Passes over a source of this share. Without a budget the largest source has one pass."""
    if budget is None:
        return (largest / share) ** (1 - exponent)
    return budget / total * share ** (exponent - 1) / powers


def fit_exponent(sources: DataFrame, total: float, min_entropy: float | None, max_repeats: float, budget: float | None) -> tuple[float, float]:
    """The exponent nearest the target, and the sum of shares raised to it.

    ``sources`` has a column ``tokens``. With ``min_entropy`` (in nats), the largest exponent
    whose weights have that entropy; otherwise the smallest at which no source is passed more
    than ``max_repeats`` times. If no exponent meets the target, the nearer end is taken.
    """
    share, low, high = F.col("tokens") / total, 0.0, 1.0
    for _ in range(ROUNDS):
        tried = sorted({low + (high - low) * k / (TRIED + 1) for k in range(TRIED + 2)})  # one, once both ends meet
        power = F.pow(share, F.col("exponent"))
        sums = sources.withColumn("exponent", F.explode(F.array(*map(F.lit, tried)))).groupBy("exponent").agg(
            F.sum(power).alias("powers"), F.sum(power * F.log(share)).alias("logs"), F.min(share).alias("least"), F.max(share).alias("largest")
        )
        found = sorted(sums.collect())
        if not found:
            return 1.0, 1.0
        if min_entropy is not None:
            spread = [log(r.powers) - r.exponent * r.logs / r.powers >= min_entropy for r in found]
            k = max([i for i, enough in enumerate(spread) if enough], default=0)
            low, high, best = found[k].exponent, found[min(k + 1, len(found) - 1)].exponent, found[k]
        else:
            within = [_repeats(total, r.least, r.exponent, r.powers, budget, r.largest) <= max_repeats * (1 + 1e-12) for r in found]
            k = min([i for i, few in enumerate(within) if few], default=len(found) - 1)
            low, high, best = found[max(k - 1, 0)].exponent, found[k].exponent, found[k]
    return best.exponent, best.powers


def mix_sources(
    docs: DataFrame, source: str = "source", max_repeats: float = 2.0, min_entropy: float | None = None,
    budget: float | None = None, seed: int = 0,
) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for.

    All columns return, with ``epoch`` (the pass over the source, from 0) and ``place`` (0 to
    1): in the order of ``place`` the sources alternate by their weights. ``budget`` is the
    size of the mix in words. Without one, the largest source is passed once and smaller
    ones more often, so every document stays. With one, each source's words come to its
    share of the budget within one document; where copies of a row meet its end, the right
    number of them enters on average.

    A null source is a source of its own. Documents without words count as one word. Rows
    that are repeated count as often as they occur. Columns named ``epoch`` or ``place`` are
    replaced. An empty table gives an empty mix.
    """
    docs = docs.drop("epoch", "place")
    plain = [c for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    # The row travels as one value, so that its columns may have any name.
    keyed = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), source).alias("mix_source"), F.xxhash64(F.lit(seed), *plain).alias("mix_order")
    ).withColumn("mix_block", F.pmod("mix_order", F.lit(BLOCKS)).cast("int"))
    sizes = settle(keyed.select("mix_source", "mix_block", "mix_order", word_count(F.col("row.text")).alias("tokens")))
    blocks = settle(sizes.groupBy("mix_source", "mix_block").agg(F.sum("tokens").alias("tokens")))
    sources = settle(blocks.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")))
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    total, largest = float(total or 1), float(largest or 1)
    exponent, powers = fit_exponent(sources, total, min_entropy, max_repeats, budget)

    share = F.col("tokens") / total
    if budget is None:
        passes = F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - exponent))
    else:
        passes = budget / total * F.pow(share, F.lit(exponent - 1)) / powers
    passes = sources.select("mix_source", passes.alias("passes"), F.col("tokens").alias("of"))
    plan = blocks.join(passes, "mix_source").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("passes") - 1e-9), F.lit(1)).cast("int") - 1))
    )
    order = Window.partitionBy("mix_source", "epoch").orderBy(F.xxhash64("epoch", "mix_block", "mix_source"), "mix_block")
    left = (F.col("passes") - F.col("epoch")) * F.col("of")  # words that the budget has left when the pass begins
    plan = plan.withColumn("before", F.sum("tokens").over(order) - F.col("tokens")).withColumn("left", left - F.col("before"))
    # A pass within the number of passes is whole; rounding must not open another for a few words.
    plan = plan.where("epoch + 1 <= passes + 1e-9 or left > 1e-6 * of")
    plan = plan.withColumn("place", (F.col("epoch") + F.col("before") / F.col("of")) / F.col("passes"))
    plan = plan.withColumn("ends", F.expr("epoch + 1 > passes + 1e-9 and left < tokens"))
    plan = settle(plan.select("mix_source", "mix_block", "epoch", "place", "left", "ends"))

    # Of the block in which the budget ends, documents go in while it lasts. Copies have the same
    # place in the order; if it ends among them, each is taken with the chance that fills it.
    ending = plan.where("ends").select("mix_source", "mix_block", "epoch", "left")
    block = ["mix_source", "mix_block", "epoch"]
    inner = Window.partitionBy(*block).orderBy("mix_order")
    taken = sizes.join(sized_broadcast(ending), ["mix_source", "mix_block"]).groupBy(*block, "left", "mix_order")
    taken = taken.agg(F.sum("tokens").alias("tokens"), F.count("*").alias("copies")).withColumn("room", F.col("left") - F.sum("tokens").over(inner) + F.col("tokens"))
    chance = F.when(F.col("copies") > 1, F.least(F.col("room") / F.col("tokens"), F.lit(1.0))).otherwise(1.0)
    last = taken.where("room > 0").groupBy(*block).agg(F.max(F.struct("mix_order", chance.alias("chance"))).alias("last"))
    plan = settle(plan.join(last, block, "left").select(*block, "place", "last"))
    mixed = keyed.join(sized_broadcast(plan), ["mix_source", "mix_block"])
    within = F.col("last").isNull() | (F.col("mix_order") < F.col("last.mix_order"))
    at_end = (F.col("mix_order") == F.col("last.mix_order")) & (F.rand(seed) < F.col("last.chance"))
    return mixed.where(within | at_end).select("row.*", "epoch", "place")
