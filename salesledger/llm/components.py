"""Connected components of a link table, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.texts import staged


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest id around it.

    ``larger``: its larger neighbours, over links in both directions;
    otherwise its smaller neighbours and itself.
    """
    turned = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    around = turned.unionByName(down) if larger else down
    least = around.groupBy(F.col("node").alias("center")).agg(F.min(F.least("node", "other")).alias("root"))
    linked = around.join(staged(least, "components"), F.col("node") == F.col("center"))
    if larger:
        out = linked.where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
    else:
        ends = F.explode(F.array("other", "node")).alias("high")
        out = linked.select(ends, F.col("root").alias("low"))
    return out.where("high > low").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``node`` and ``root``.

    ``links`` has one row per link between the ids in columns ``a`` and ``b``,
    in either direction; repeats, self-links and links with a null end add
    nothing.  Ids without a link, and the roots themselves, have no row.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    ends = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"), (F.col(a) < F.col(b)).alias("up"))
    edges = staged(ends.where("up is not null and low < high").select("high", "low").distinct(), "components")
    state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    while state[0]:
        edges = staged(_to_smallest(_to_smallest(edges, larger=True), larger=False), "components")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
