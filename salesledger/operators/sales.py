"""The hourly per-product sales fold: quantity, exact total paid and latest price.

The three measures are one aggregate over (window_start, product_id).  Spark
runs it as a partial aggregate before the shuffle and a final one after, so
a hot product is summed up inside each map task and never piles up on one
reducer.  "Latest" is the price of the item processed last, by an explicit
arrival key, never by timestamp and never by shuffle order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import arrival_key, window_end, window_start
from salesledger.operators.items import distinct_items, graced_items

SALES_COLUMNS = ["window_start", "window_end", "product_id", "latest_price", "total_price_paid", "quantity"]


def fold_hourly(items: DataFrame, order_key: Column, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Fold items (product_id, price, timestamp or window_start) into hourly sales rows.

    ``order_key`` orders items in processing order; the price of the greatest
    key is the latest price.
    """
    if "window_start" not in items.columns:
        items = items.withColumn("window_start", window_start(F.col("timestamp"), cfg.window_ms))
    return (
        items.groupBy("window_start", "product_id")
        .agg(
            F.max_by(F.col("price"), order_key).alias("latest_price"),
            F.sum("price").alias("total_price_paid"),
            F.count(F.lit(1)).alias("quantity"),
        )
        .select(
            "window_start",
            window_end(F.col("window_start"), cfg.window_ms).alias("window_end"),
            "product_id",
            "latest_price",
            "total_price_paid",
            "quantity",
        )
    )


def stream_order_key() -> Column:
    """Processing order on a topic: (partition, offset, list position)."""
    return arrival_key(F.col("partition"), F.col("offset"), F.col("pos"))


def enriched_items(enriched_topic: DataFrame) -> DataFrame:
    """Items of valid distinct enriched records, cut to what the fold needs."""
    return distinct_items(enriched_topic)


def hourly_product_sales(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """All items of the enriched stream folded per product and hour, with no lateness cut."""
    return fold_hourly(enriched_items(enriched_topic), stream_order_key(), cfg)


def sales_quantity(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    return hourly_product_sales(enriched_topic, cfg).select("window_start", "product_id", "quantity")


def sales_total_paid(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    return hourly_product_sales(enriched_topic, cfg).select("window_start", "product_id", "total_price_paid")


def sales_latest_price(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    return hourly_product_sales(enriched_topic, cfg).select("window_start", "product_id", "latest_price")


def hourly_sales_with_grace(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """The hourly sales table: items on time under the per-record grace rule, folded."""
    items = graced_items(enriched_topic, cfg).filter(F.col("on_time"))
    return fold_hourly(items, stream_order_key(), cfg)
