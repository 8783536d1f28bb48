"""What customers paid, and how much of the sales comes from orders delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import utc_date, window_start
from salesledger.operators.items import checked_enriched, explode_items
from salesledger.operators.topics import RECORD_ID, distinct_records

_MONEY = "decimal(28,2)"


def customer_daily_spend(enriched_topic: DataFrame) -> DataFrame:
    """Total paid per customer and UTC day, and per customer and month.

    Records without a customer key, and orders without products, add nothing.
    Each order is summed up before the first shuffle, and months are added up
    from days.
    """
    orders = checked_enriched(enriched_topic).where("reject_reason IS NULL AND key IS NOT NULL AND size(products) > 0")
    paid = F.aggregate("products", F.lit(0).cast(_MONEY), lambda total, p: (total + p["price"]).cast(_MONEY))
    orders = orders.select(*RECORD_ID, "customer_id", utc_date(F.col("timestamp")).alias("day"), paid.alias("paid"))
    days = distinct_records(orders).groupBy("customer_id", "day").agg(F.sum("paid").alias("paid"))
    periods = F.array(
        F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")),
        F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("period_start")),
    )
    return (
        days.select("customer_id", F.inline(periods), "paid")
        .groupBy("customer_id", "period", "period_start")
        .agg(F.sum("paid").cast(_MONEY).alias("total_paid"))
    )


def sent_records(enriched_topic: DataFrame) -> DataFrame:
    """Valid enriched records with a digest of their value, by which resends are recognised (copies not yet removed)."""
    records = checked_enriched(enriched_topic, with_digest=True).where("reject_reason IS NULL")
    products = F.transform("products", lambda p: F.struct(p["id"].alias("id"), p["price"].alias("price")))
    return records.select(*RECORD_ID, "timestamp", "key", "digest", products.alias("products"))


def resent_order_sales(records: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Units and money per product and hour that come from resends, given :func:`sent_records`.

    A resend has the key and value of a record at a lower offset of its
    partition.  The first offset of each order comes from an aggregate that is
    partial before its shuffle, so an order sent very often is no burden.
    """
    first = records.groupBy("topic", "partition", "key", "digest").agg(F.min("offset").alias("offset"))
    resends = records.join(first.select(*RECORD_ID), RECORD_ID, "left_anti")
    items = explode_items(resends.drop("key", "digest")).dropDuplicates([*RECORD_ID, "pos"])
    return items.groupBy(window_start(F.col("timestamp"), cfg.window_ms).alias("window_start"), "product_id").agg(
        F.count(F.lit(1)).alias("resent_quantity"), F.sum("price").cast(_MONEY).alias("resent_total")
    )
