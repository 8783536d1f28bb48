"""Orders that were never enriched, found by joining the orders stream with the enriched stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.topics import RECORD_ID
from salesledger.streaming.hourly import _trigger

REPORT = ["partition", "offset", "customer_id", "order_id", "timestamp"]


def orders_without_partner(orders: DataFrame, enriched: DataFrame, within: str = "1 hour", latest: str = "30 days") -> DataFrame:
    """The records of the stream ``orders`` for which ``enriched`` has none of the same customer and order ``within`` that time.

    ``orders`` has the columns of ``REPORT`` and a topic, ``enriched`` has ``customer_id``,
    ``order_id`` and ``timestamp``; a partner may be as old as the order, but not older.  A
    report comes once both streams are ``latest`` past the last moment for a partner:
    records may come so much later than newer ones, and are kept so long.  Copies count once.
    """
    orders = orders.withWatermark("timestamp", latest).dropDuplicatesWithinWatermark(RECORD_ID)
    partners = enriched.select(
        F.col("customer_id").alias("_customer"), F.col("order_id").alias("_order"), F.col("timestamp").alias("_at")
    ).withWatermark("_at", latest)
    same = (F.col("customer_id") == F.col("_customer")) & (F.col("order_id") == F.col("_order"))
    in_time = F.col("_at").between(F.col("timestamp"), F.col("timestamp") + F.expr(f"INTERVAL {within}"))
    return orders.join(partners, same & in_time, "left_outer").where("_at is null").select(REPORT)


def start_unenriched_orders(
    orders: DataFrame, enriched: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False,
    processing_time: str | None = None, **limits: str,
):
    """Start the report; Spark's file sink takes each micro-batch's rows into ``out_dir`` exactly once."""
    found = orders_without_partner(orders, enriched, **limits)
    writer = found.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()
