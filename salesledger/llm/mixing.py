"""Mixes sources by temperature: small sources are repeated, in a shuffled order that keeps to a token budget.

Every source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are), and the exponent is narrowed down until the mix
meets a target.  The weights are then realised as passes over each source.  A
pass is a permutation of blocks, and of the documents in each block, so that
running token sums never need a source in one task.  Everything is DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.llm.texts import staged, words


def _spread(exponent: float, largest: int) -> tuple[Column, Column]:
    """Entropy (in nats) of the weights under an exponent, and how often the most repeated source is used."""
    weight = F.pow(F.col("tokens") / largest, F.lit(exponent))
    entropy = F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)
    return entropy, F.max(weight / (F.col("tokens") / largest))


def find_exponent(totals: DataFrame, max_repeats: float, min_entropy: float | None = None) -> float:
    """The exponent for a table of ``tokens`` by source: the flattest mix that the target and the limit allow.

    Without ``min_entropy`` that is the smallest exponent under which no source
    is used more than ``max_repeats`` times.  With it, the mix gets only as flat
    as the entropy asks.  Each step halves the range four times: one
    aggregation judges the 15 exponents in between.
    """
    known = totals.where("tokens > 0")
    largest = known.agg(F.max("tokens")).first()[0]
    low, high = 0.0, 1.0
    while largest and high - low > 1e-6:
        tried = [low + (high - low) * i / 16 for i in range(17)]
        found = known.agg(*[c for e in tried for c in _spread(e, largest)]).first()
        fits = [
            found[2 * i + 1] <= max_repeats * (1 + 1e-12) and (min_entropy is None or found[2 * i] <= min_entropy)
            for i in range(17)
        ]
        if fits[0]:
            return low
        if not any(fits):
            return high
        i = fits.index(True)
        low, high = tried[i - 1], tried[i]
    return high


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    min_entropy: float | None = None,
    seed: int = 17,
    block_docs: int = 10_000,
    tokens: Column | None = None,
) -> DataFrame:
    """The order in which to show documents (``doc_id``, ``text``, ``source``) so that sources meet their weights.

    The largest source is used once and the others as often as their weight
    asks, at most ``max_repeats`` times, so every document appears.  One row
    per showing: ``doc_id``, ``source``, ``epoch`` (from 0), ``tokens`` and
    ``position``, from 0 to 1.  Sorted by position, every part of the mix holds
    the sources in about their weights.  A last, partial pass takes documents
    while they fit the source's budget.

    ``tokens`` is the size of a document, its number of words by default.
    Documents without tokens are shown once per full pass.  Null sources form
    a source of their own.  Rows that share an id are one document.  An empty
    table gives no rows.
    """
    size = F.size(words(F.col("text"))) if tokens is None else tokens
    sized = docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("tokens"))
    sized = staged(sized.groupBy("doc_id").agg(F.min("source").alias("source"), F.max("tokens").alias("tokens")), "mixing")
    totals = staged(sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), "mixing")
    exponent = find_exponent(totals, max_repeats, min_entropy)
    largest = totals.agg(F.max("tokens")).first()[0] or 1
    repeats = F.when(F.col("tokens") > 0, F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    plan = totals.select(
        F.col("source").alias("of"),
        F.col("tokens").alias("total"),
        F.round(repeats, 9).alias("repeats"),
        F.ceil(F.col("docs") / block_docs).alias("blocks"),
    )
    passes = F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)).alias("epoch")
    shown = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("*", passes)
    order = F.xxhash64("doc_id", "epoch", F.lit(seed))
    block = F.floor((F.shiftright(order, 32) / 2.0**32 + 0.5) * F.col("blocks"))  # rises with the order
    shown = staged(shown.withColumn("order", order).withColumn("block", block), "mixing")

    one_pass = ["source", "epoch"]
    sums = shown.groupBy(*one_pass, "block").agg(F.sum("tokens").alias("held"))
    earlier = Window.partitionBy(*one_pass).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = staged(
        sums.select(F.col("source").alias("of"), F.col("epoch").alias("in_epoch"), F.col("block").alias("in_block"),
                    F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")),
        "mixing",
    )
    in_block = Window.partitionBy(*one_pass, "block").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("epoch") == F.col("in_epoch")) & (F.col("block") == F.col("in_block"))
    start = F.col("before") + F.coalesce(F.sum("tokens").over(in_block), F.lit(0))
    placed = shown.drop("of").join(before, same).withColumn("start", start)
    fits = F.col("start") + F.col("tokens") <= (F.col("repeats") - F.col("epoch")) * F.col("total")
    whole = F.col("epoch") < F.floor("repeats")
    position = (F.col("epoch") + F.col("start") / F.greatest("total", F.lit(1))) / F.col("repeats")
    return placed.where(whole | fits).select("doc_id", "source", "epoch", "tokens", position.alias("position"))
