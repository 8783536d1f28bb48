"""The orders stream straight to hourly sales: enrich, withhold, judge lateness, fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.operators.catalog import first_listings
from salesledger.operators.enrich import passing_order_checks
from salesledger.operators.items import judge_items, with_stream_time
from salesledger.operators.sales import fold_hourly, stream_order_key
from salesledger.operators.topics import RECORD_ID, decoded_orders
from salesledger.sources.sinks import written


def accepted_topic_items(order_topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Priced items of accepted order records (copies not yet removed).

    A record is accepted when it has a key, passes the order checks and every
    element is a listed id whose first listing has a price.  Items are priced
    by one join on product id; the (normally few) refused records are removed
    with an anti-join that adaptive execution broadcasts when small.
    """
    return accepted_items_decoded(decoded_orders(order_topic), catalog)


def accepted_items_decoded(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`accepted_topic_items` on already decoded records."""
    orders = passing_order_checks(decoded).filter(F.col("key").isNotNull())
    items = orders.select(*RECORD_ID, "timestamp", F.posexplode("product_ids").alias("pos", "product_id"))
    listings = first_listings(catalog).select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    priced = items.join(listings, "product_id", "left")
    refused = priced.filter(F.col("_price").isNull()).select(*RECORD_ID).distinct()
    good = priced.filter(F.col("_price").isNotNull()).join(refused, RECORD_ID, "left_anti")
    return good.select(*RECORD_ID, "timestamp", "pos", "product_id", F.col("_price").alias("price"))


def topic_hourly_sales(
    order_topic: DataFrame, catalog: DataFrame, cfg: LedgerConfig = DEFAULT, carried: DataFrame | None = None
) -> DataFrame:
    """Hourly sales of the accepted orders of the orders stream under the per-record grace rule."""
    items = with_stream_time(accepted_topic_items(order_topic, catalog), cfg, carried, row_key=("offset", "pos"))
    on_time = judge_items(items, cfg).filter(F.col("on_time"))
    return fold_hourly(on_time, stream_order_key(), cfg)


def staged_topic_hourly_sales(
    order_topic: DataFrame, catalog: DataFrame, folder: str, cfg: LedgerConfig = DEFAULT
) -> DataFrame:
    """:func:`topic_hourly_sales`, with the priced items written once under ``folder`` first.

    The grace rule reads its input twice (clock and items); reading a
    compact written copy avoids decoding and joining the orders twice.
    """
    staged = written(accepted_topic_items(order_topic, catalog), folder)
    items = with_stream_time(staged, cfg, row_key=("offset", "pos"))
    on_time = judge_items(items, cfg).filter(F.col("on_time"))
    return fold_hourly(on_time, stream_order_key(), cfg)
