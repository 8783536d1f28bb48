"""Streaming jobs that keep the hourly sales table current.

Both apply the exact per-record grace rule: an item counts only if its window's
end plus the grace lies after the greatest item timestamp of its topic partition
up to it in offset order.  Records may arrive in any order and more than once;
see :mod:`salesledger.streaming.sales_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.operators.enrich import refused_decoded, unpriced_decoded
from salesledger.operators.items import checked_enriched, explode_items
from salesledger.operators.topics import RECORD_ID, audit_view, decoded_orders
from salesledger.plans.topic_sales import accepted_items_decoded
from salesledger.sources.sinks import write_batch
from salesledger.sources.tables import spread
from salesledger.streaming import sales_table


def enriched_batch(batch: DataFrame, batch_id: int, table_dir: str, cfg: LedgerConfig = DEFAULT) -> None:
    """Fold one micro-batch of enriched records into the table."""
    batch = spread(batch).persist()
    write_batch(audit_view(batch), f"{table_dir}/audit", batch_id)
    # Decoded once and kept for the quarantine and the items of this batch.
    checked = checked_enriched(batch).persist()
    refused = checked.filter(F.col("reject_reason").isNotNull())
    write_batch(refused.select(*RECORD_ID, "timestamp", "reject_reason"), f"{table_dir}/quarantine", batch_id)
    records = checked.filter(F.col("reject_reason").isNull()).select(
        *RECORD_ID,
        "timestamp",
        F.transform("products", lambda p: F.struct(p["id"].alias("id"), p["price"].alias("price"))).alias("products"),
    )
    sales_table.add_items(explode_items(records), table_dir, batch_id, cfg)
    checked.unpersist()
    batch.unpersist()


def orders_batch(
    batch: DataFrame, batch_id: int, catalog: DataFrame, table_dir: str, cfg: LedgerConfig = DEFAULT
) -> None:
    """Enrich one micro-batch of order records and fold its accepted items into the table."""
    decoded = decoded_orders(spread(batch)).persist()
    refused = refused_decoded(decoded, catalog).unionByName(unpriced_decoded(decoded, catalog))
    write_batch(refused, f"{table_dir}/quarantine", batch_id)
    sales_table.add_items(accepted_items_decoded(decoded, catalog), table_dir, batch_id, cfg)
    decoded.unpersist()


def start_materialize_hourly_sales(
    enriched_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    cfg: LedgerConfig = DEFAULT,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
):
    """Start the job that keeps the table at ``table_dir`` current from the enriched stream.

    With a ``name``, the view of that name shows the table, and each micro-batch as it is written.
    """
    if name:
        sales_table.name_table(enriched_stream.sparkSession, table_dir, name, cfg)
    writer = enriched_stream.writeStream.foreachBatch(lambda df, bid: enriched_batch(df, bid, table_dir, cfg))
    return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, processing_time).start()


def start_closed_hour_feed(
    enriched_stream: DataFrame, table_dir: str, checkpoint_dir: str, cfg: LedgerConfig = DEFAULT, available_now: bool = False,
    processing_time: str | None = None,
):
    """Start the job that hands on each hour's sales once, when no item can count in it any more.

    It keeps an hourly sales table at ``table_dir`` to do so; the feed is its folder
    ``closed``.  Figures there are never revised, so the records of a topic partition must
    come in the order of their offsets, and every partition's first items in the first micro-batch.
    """

    def run(df: DataFrame, bid: int) -> None:
        enriched_batch(df, bid, table_dir, cfg)
        sales_table.feed_closed_hours(df.sparkSession, table_dir, bid)

    writer = enriched_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def start_order_topic_to_hourly_sales(
    order_stream: DataFrame,
    catalog: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    cfg: LedgerConfig = DEFAULT,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Start the one-job path from the orders stream to the hourly sales table."""
    writer = order_stream.writeStream.foreachBatch(lambda df, bid: orders_batch(df, bid, catalog, table_dir, cfg))
    return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, processing_time).start()


def start_enrichment_time_sales(orders: DataFrame, catalog: DataFrame, table_dir: str, checkpoint_dir: str, **options):
    """Start hourly sales windowed on the wall-clock time at which each order is enriched.

    The clock is that of the micro-batch, which a retry keeps.  Copies of a record would
    get different times, so Spark's streaming state drops them first.
    """
    stamped = orders.dropDuplicates(RECORD_ID).withColumn("timestamp", F.current_timestamp())
    return start_order_topic_to_hourly_sales(stamped, catalog, table_dir, checkpoint_dir, **options)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
