"""Products that are bought together: which ones share orders, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.operators.items import checked_enriched
from salesledger.operators.topics import RECORD_ID


def order_baskets(enriched_topic: DataFrame) -> DataFrame:
    """The different sets of products (``ids``, sorted) in valid enriched records, with the number of ``orders`` that hold each.

    Most orders are short, so many are alike, and later steps handle each set once.
    """
    valid = checked_enriched(enriched_topic).filter(F.col("reject_reason").isNull())
    ids = F.array_sort(F.array_distinct(F.transform("products", lambda p: p["id"])))
    # Copies of a record are equal in all columns.
    records = valid.select(*RECORD_ID, ids.alias("ids")).distinct()
    return records.groupBy("ids").agg(F.count("*").alias("orders"))


def products_bought_together(baskets: DataFrame, places: int = 10) -> DataFrame:
    """For each product the ``places`` others that share most orders with it; of equal ones, those with lower ids.

    ``share`` is the part of the product's own orders that hold the companion too.
    Each pair is counted once and then read in both directions.  Every task adds up
    its own pairs before they are dealt out, so products that stand in most orders are no burden.
    """
    own = baskets.select(F.explode("ids").alias("product_id"), "orders").groupBy("product_id").agg(F.sum("orders").alias("orders"))
    firsts = baskets.select("ids", "orders", F.posexplode("ids").alias("i", "one"))
    behind = F.slice("ids", F.col("i") + 2, F.size("ids"))
    pairs = firsts.select("one", F.explode(behind).alias("other"), "orders").groupBy("one", "other").agg(F.sum("orders").alias("shared_orders"))
    way = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id"))
    both = pairs.select(F.explode(F.array(way("one", "other"), way("other", "one"))).alias("p"), "shared_orders").select("p.*", "shared_orders")
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= places)
    return top.join(own, "product_id").select(
        "product_id", "companion_id", "rank", "shared_orders", (F.col("shared_orders") / F.col("orders")).alias("share")
    )
