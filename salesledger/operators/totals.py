"""Sales added up: by product, customer, day and overall in one pass, and the best sellers of every hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import utc_date, window_start
from salesledger.operators.items import checked_enriched, distinct_items
from salesledger.operators.topics import RECORD_ID


def items_with_customer(enriched_topic: DataFrame) -> DataFrame:
    """Items of valid distinct enriched records with ``key`` and ``customer_id``.

    ``opens_order`` is 1 for the first item of a record and ``opens_product`` for the
    first one of a product in it, so that adding them up counts orders.
    """
    valid = checked_enriched(enriched_topic).filter(F.col("reject_reason").isNull())
    ids = F.transform("products", lambda p: p["id"])
    items = valid.select(*RECORD_ID, "timestamp", "key", "customer_id", ids.alias("ids"), F.posexplode("products").alias("pos", "p"))
    first = F.array_position("ids", F.col("p.id")) == F.col("pos") + 1
    # Copies of a record are equal in all columns, and go before the rows are dealt out.
    return items.select(
        *RECORD_ID, "pos", "timestamp", "key", "customer_id", F.col("p.id").alias("product_id"), F.col("p.price").alias("price"),
        (F.col("pos") == 0).cast("long").alias("opens_order"), first.cast("long").alias("opens_product"),
    ).distinct()


def sales_totals_by_level(enriched_topic: DataFrame) -> DataFrame:
    """Orders, units and money per product, per customer, per UTC day and in total, as one report.

    ``level`` names what a row is for.  Items without a customer key are one customer, null.
    """
    items = items_with_customer(enriched_topic).withColumn("day", utc_date(F.col("timestamp")))
    groups = [F.col(c) for c in ("product_id", "customer_id", "day")]
    totals = items.groupingSets([[g] for g in groups] + [[]], *groups).agg(
        F.grouping("product_id").alias("no_product"), F.grouping("customer_id").alias("no_customer"), F.grouping("day").alias("no_day"),
        F.sum("opens_product").alias("with_product"), F.sum("opens_order").alias("orders"),
        F.count("*").alias("units"), F.sum("price").cast("decimal(28,2)").alias("total_paid"),
    )
    level = (
        F.when(F.col("no_product") == 0, "product").when(F.col("no_customer") == 0, "customer")
        .when(F.col("no_day") == 0, "day").otherwise("total")
    )
    orders = F.when(F.col("no_product") == 0, F.col("with_product")).otherwise(F.col("orders"))
    # Without any items there is no total either.
    return totals.where("units > 0").select(level.alias("level"), *groups, orders.alias("orders"), "units", "total_paid")


def hourly_best_sellers(enriched_topic: DataFrame, places: int = 10, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """The products on the first ``places`` places of each hour by units sold; equal units share a place.

    Units are added up before products are compared, and every task leaves out what can't
    reach a place among its own products, so a busy hour is no burden.
    """
    hour = window_start(F.col("timestamp"), cfg.window_ms).alias("window_start")
    units = distinct_items(enriched_topic).groupBy(hour, "product_id").agg(F.count("*").alias("units"))
    best = Window.partitionBy("window_start").orderBy(F.desc("units"))
    return units.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= places).select("window_start", "product_id", "rank", "units")

