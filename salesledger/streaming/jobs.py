"""Streaming jobs as functions of (spark, base_dir): run to the end of the input, return the result.

Each run reads the captured tables under ``base_dir`` as streams (from the
earliest record, with a fresh checkpoint), processes everything available,
and returns what the job maintains.  Outputs and checkpoints go to a new
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesledger.operators.catalog import reduced_catalog
from salesledger.operators.topics import after_cutover, before_cutover, cutover_offsets
from salesledger.plans.replay import run_hourly_sales_backfill
from salesledger.sources.sinks import new_run_dir, read_batches, written
from salesledger.sources.tables import read_catalog, read_topic, stream_submissions, stream_topic, table_path
from salesledger.streaming import hourly, product_orders, sales_table, sessions
from salesledger.streaming.flows import (
    start_order_enrichment,
    start_order_intake,
    start_read_enriched_orders,
    start_read_orders,
    start_watermark_sales,
    read_watermark_sales,
)

#: Most files that a micro-batch takes, so that catching up on a long topic does not hold all of it at once.
FILES_PER_BATCH = 1000


def _read_topic(spark: SparkSession, base_dir: str, topic: str, start) -> DataFrame:
    run = new_run_dir(spark, f"read_{topic}")
    source = stream_topic(spark, table_path(base_dir, topic), FILES_PER_BATCH)
    hourly.run_to_end(start(source, run, f"{run}/checkpoint", available_now=True))
    return read_batches(spark, f"{run}/records", "partition", "offset").drop("batch_id")


def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders topic, consumed from its earliest record and decoded into typed orders."""
    return _read_topic(spark, base_dir, "order_topic", start_read_orders)


def read_enriched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched topic, consumed from its earliest record, with nested products decoded exactly."""
    return _read_topic(spark, base_dir, "enriched_topic", start_read_enriched_orders)


def materialize_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly sales table after streaming the whole enriched topic."""
    run = new_run_dir(spark, "materialize_hourly_sales")
    source = stream_topic(spark, table_path(base_dir, "enriched_topic"), FILES_PER_BATCH)
    q = hourly.start_materialize_hourly_sales(
        source, f"{run}/table", f"{run}/checkpoint", available_now=True, name=sales_table.TABLE_NAME
    )
    hourly.run_to_end(q)
    return sales_table.read_hourly_sales(spark, f"{run}/table")


def hourly_sales_handover(
    spark: SparkSession, base_dir: str, cutover: dt.datetime = dt.datetime(2026, 3, 9, 12, 30, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Load the records before ``cutover`` as one batch, then let the stream carry on in the same table.

    The stream leaves out what was loaded.
    """
    run, path = new_run_dir(spark, "hourly_sales_handover"), table_path(base_dir, "enriched_topic")
    records = read_topic(spark, path)
    first_live = written(cutover_offsets(records, cutover), f"{run}/first_live")
    run_hourly_sales_backfill(before_cutover(records, first_live), f"{run}/table", sales_table.TABLE_NAME)
    source = after_cutover(stream_topic(spark, path, FILES_PER_BATCH), first_live)
    q = hourly.start_materialize_hourly_sales(source, f"{run}/table", f"{run}/checkpoint", available_now=True)
    hourly.run_to_end(q)
    return sales_table.with_live_quantity(spark, f"{run}/table")


def closed_hour_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed of hours whose sales are final, after streaming the whole enriched topic."""
    run = new_run_dir(spark, "closed_hour_sales_feed")
    source = stream_topic(spark, table_path(base_dir, "enriched_topic"), FILES_PER_BATCH)
    hourly.run_to_end(hourly.start_closed_hour_feed(source, f"{run}/table", f"{run}/checkpoint", available_now=True))
    return read_batches(spark, f"{run}/table/closed", "window_start", "product_id").drop("batch_id")


def customer_buying_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's buying sessions after streaming the whole enriched topic."""
    run = new_run_dir(spark, "customer_buying_sessions")
    source = stream_topic(spark, table_path(base_dir, "enriched_topic"), FILES_PER_BATCH)
    hourly.run_to_end(sessions.start_buying_sessions(source, f"{run}/table", f"{run}/checkpoint", available_now=True))
    return sessions.read_sessions(spark, f"{run}/table")


def orders_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accepted orders and units every listed product has, after streaming the whole orders topic."""
    run = new_run_dir(spark, "orders_per_product")
    source = stream_topic(spark, table_path(base_dir, "order_topic"), FILES_PER_BATCH)
    catalog = reduced_catalog(read_catalog(spark, table_path(base_dir, "product_catalog")))
    q = product_orders.start_product_orders(source, catalog, f"{run}/table", f"{run}/checkpoint", available_now=True)
    hourly.run_to_end(q)
    return product_orders.read_product_orders(catalog, f"{run}/table")


def order_topic_to_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly sales table after streaming the whole orders topic through enrichment."""
    run = new_run_dir(spark, "order_topic_to_hourly_sales")
    source = stream_topic(spark, table_path(base_dir, "order_topic"), FILES_PER_BATCH)
    catalog = reduced_catalog(read_catalog(spark, table_path(base_dir, "product_catalog")))
    q = hourly.start_order_topic_to_hourly_sales(
        source, catalog, f"{run}/table", f"{run}/checkpoint", available_now=True
    )
    hourly.run_to_end(q)
    return sales_table.read_hourly_sales(spark, f"{run}/table")


def order_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders after streaming every submission through intake."""
    run = new_run_dir(spark, "order_intake")
    source = stream_submissions(spark, table_path(base_dir, "order_submissions"), FILES_PER_BATCH)
    q = start_order_intake(source, run, f"{run}/checkpoint", available_now=True)
    hourly.run_to_end(q)
    return read_batches(spark, f"{run}/accepted", "seq").select("seq", "customer_id", "order_id", "product_ids", "ts")


def order_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders after streaming the whole orders topic through enrichment."""
    run = new_run_dir(spark, "order_enrichment")
    source = stream_topic(spark, table_path(base_dir, "order_topic"), FILES_PER_BATCH)
    catalog = reduced_catalog(read_catalog(spark, table_path(base_dir, "product_catalog")))
    q = start_order_enrichment(source, catalog, run, f"{run}/checkpoint", available_now=True)
    hourly.run_to_end(q)
    return read_batches(spark, f"{run}/accepted", "partition", "offset").select(
        "customer_id", "order_id", "products", "partition", "offset", "timestamp"
    )


def hourly_sales_watermark_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly sales kept by Spark's own event-time watermark (one global clock per micro-batch)."""
    run = new_run_dir(spark, "hourly_sales_watermark_stream")
    source = stream_topic(spark, table_path(base_dir, "enriched_topic"), FILES_PER_BATCH)
    q = start_watermark_sales(source, f"{run}/table", f"{run}/checkpoint", available_now=True)
    hourly.run_to_end(q)
    return read_watermark_sales(spark, f"{run}/table")


def hourly_sales_by_enrichment_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly sales windowed on the wall-clock time at which each order was enriched."""
    run = new_run_dir(spark, "hourly_sales_by_enrichment_time")
    source = stream_topic(spark, table_path(base_dir, "order_topic"), FILES_PER_BATCH)
    catalog = reduced_catalog(read_catalog(spark, table_path(base_dir, "product_catalog")))
    q = hourly.start_enrichment_time_sales(source, catalog, f"{run}/table", f"{run}/checkpoint", available_now=True)
    hourly.run_to_end(q)
    return sales_table.read_hourly_sales(spark, f"{run}/table")
