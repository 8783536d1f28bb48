"""Prices over time: what customers were charged, against the catalog and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import utc_date, window_start
from salesledger.operators.catalog import first_listings
from salesledger.operators.items import distinct_items
from salesledger.operators.sales import stream_order_key


def price_drift(enriched_topic: DataFrame, catalog: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """How far the prices charged per product and hour lie from the catalog price of today.

    Items are folded before the catalog is joined, so a popular product sends
    one row per hour into the join.  Without a catalog price the drifts are null.
    """
    start = window_start(F.col("timestamp"), cfg.window_ms).alias("window_start")
    hours = distinct_items(enriched_topic).groupBy(start, "product_id").agg(
        F.count(F.lit(1)).alias("quantity"), F.min("price").alias("low"), F.max("price").alias("high"), F.sum("price").alias("paid")
    )
    listed = first_listings(catalog).select(F.col("id").alias("product_id"), F.col("price").alias("catalog_price"))
    at_catalog_price = F.col("quantity").cast("decimal(18,0)") * F.col("catalog_price")
    return hours.join(listed, "product_id", "left").select(
        "window_start", "product_id", "catalog_price", "quantity",
        (F.col("low") - F.col("catalog_price")).cast("decimal(19,2)").alias("min_drift"),
        (F.col("high") - F.col("catalog_price")).cast("decimal(19,2)").alias("max_drift"),
        (F.col("paid") - at_catalog_price).cast("decimal(29,2)").alias("total_drift"),
    )


def charged_prices(enriched_topic: DataFrame) -> DataFrame:
    """The price of each product at each timestamp at which it was sold: that of the item processed last."""
    return distinct_items(enriched_topic).groupBy("product_id", "timestamp").agg(
        F.max_by("price", stream_order_key()).alias("price")
    )


def price_history(enriched_topic: DataFrame) -> DataFrame:
    """One row per period in which a product's price stayed the same; the last period has no end.

    Repeated prices are removed day by day first.  Only a product's changes of
    price, and its first price of each day, are then put in order as a whole.
    """
    changed = F.col("before").isNull() | (F.col("before") != F.col("price"))
    in_day = Window.partitionBy("product_id", "day").orderBy("timestamp")
    overall = Window.partitionBy("product_id").orderBy("timestamp")
    prices = charged_prices(enriched_topic).withColumn("day", utc_date(F.col("timestamp")))
    for order in (in_day, overall):
        prices = prices.withColumn("before", F.lag("price").over(order)).where(changed).drop("before")
    return prices.select(
        "product_id", F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(overall).alias("valid_to"), "price"
    )


def prices_as_of(asked: DataFrame, prices: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """The last of :func:`charged_prices` at or before each (product_id, timestamp) of ``asked``, null if there is none.

    Time is cut into hours: each hour is searched on its own, and what was last
    charged before it comes from a table with one row per product and hour.
    """
    times = asked.select("product_id", "timestamp", F.lit(None).cast("decimal(18,2)").alias("price"))
    times = times.unionByName(prices).groupBy("product_id", "timestamp").agg(F.max("price").alias("price"))
    times = times.withColumn("hour", window_start(F.col("timestamp"), cfg.window_ms))
    hours = times.groupBy("product_id", "hour").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), F.col("timestamp"))).alias("last")
    )
    earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("product_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy("product_id", "hour").orderBy("timestamp")
    within = times.withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    return within.join(hours, ["product_id", "hour"]).select(
        "product_id", "timestamp", F.coalesce("price", "before").alias("price")
    )


def at_past_prices(orders: DataFrame, prices: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Enriched orders (see ``enrich.order_enrichment``) at the prices charged when each was placed.

    A product never charged before an order keeps the order's own price.
    """
    record = ["partition", "offset"]
    items = orders.select(*record, "timestamp", F.posexplode("products").alias("pos", "p")).withColumn("product_id", F.col("p.id"))
    past = prices_as_of(items, prices, cfg).withColumnRenamed("price", "past")
    product = F.struct("p.id", "p.name", F.coalesce("past", "p.price").alias("price"))
    lists = items.join(past, ["product_id", "timestamp"]).groupBy(*record).agg(
        F.sort_array(F.collect_list(F.struct("pos", product.alias("product")))).alias("repriced")
    )
    products = F.coalesce(F.col("repriced.product"), F.col("products"))
    return orders.join(lists, record, "left").select(
        "customer_id", "order_id", products.alias("products"), *record, "timestamp"
    )
