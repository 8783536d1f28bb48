"""Intake and enrichment streams, topic readers, and hourly sales timed by Spark's watermark.

Every job adds each micro-batch's rows to a ``batch_id=<n>`` folder and keeps its
position in a checkpoint, so after a stop it resumes without losing a record.  A
retried batch repeats rows, as topics may; readers tell them apart by record id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.operators import enrich, intake, topics
from salesledger.operators.items import checked_enriched, explode_items
from salesledger.operators.sales import SALES_COLUMNS, stream_order_key
from salesledger.sources.sinks import read_batches, write_batch
from salesledger.sources.tables import spread
from salesledger.streaming.hourly import _trigger


def order_intake_batch(batch: DataFrame, batch_id: int, out_dir: str, partitions: int = 2) -> None:
    """Validate one micro-batch of submissions: publish accepted orders, quarantine the rest."""
    checked = intake.checked_submissions(spread(batch)).persist()
    accepted = checked.filter(F.col("reject_reason").isNull())
    write_batch(accepted.select("seq", "customer_id", "order_id", "product_ids", "ts"), f"{out_dir}/accepted", batch_id)
    records = intake.as_topic_records(intake.order_records(accepted), partitions)
    write_batch(records, f"{out_dir}/orders_topic", batch_id)
    refused = checked.filter(F.col("reject_reason").isNotNull())
    write_batch(refused.select("seq", "body", "reject_reason"), f"{out_dir}/quarantine", batch_id)
    checked.unpersist()


def start_order_intake(
    submissions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    partitions: int = 2,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Start bulk intake: submissions in, orders topic capture, accepted orders and quarantine out."""
    writer = submissions.writeStream.foreachBatch(
        lambda df, bid: order_intake_batch(df, bid, out_dir, partitions)
    ).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def order_enrichment_batch(batch: DataFrame, batch_id: int, catalog: DataFrame, out_dir: str) -> None:
    """Enrich one micro-batch of order records.

    Logs every consumed record to the audit table first, then writes the
    accepted orders, their enriched-orders records and the quarantine.
    """
    batch = spread(batch).persist()
    write_batch(topics.audit_view(batch), f"{out_dir}/audit", batch_id)
    decoded = topics.decoded_orders(batch).persist()
    enriched = enrich.enrichment_decoded(decoded, catalog).persist()
    accepted = enrich.accepted_enrichment(enriched)
    write_batch(
        accepted.select("customer_id", "order_id", "products", "partition", "offset", "timestamp"),
        f"{out_dir}/accepted",
        batch_id,
    )
    write_batch(enrich.as_enriched_records(accepted), f"{out_dir}/enriched_topic", batch_id)
    write_batch(enrich.all_refused(decoded, enriched), f"{out_dir}/quarantine", batch_id)
    enriched.unpersist()
    decoded.unpersist()
    batch.unpersist()


def start_order_enrichment(
    orders: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Start enrichment: orders topic in; audit, enriched topic, accepted orders and quarantine out."""
    writer = orders.writeStream.foreachBatch(
        lambda df, bid: order_enrichment_batch(df, bid, catalog, out_dir)
    ).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def watermark_sales(enriched_stream: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Hourly sales as a Spark stateful aggregation with one event-time watermark.

    The watermark trails the greatest timestamp seen in earlier micro-batches
    by the grace, over all partitions at once; rows behind it are dropped and
    windows behind it leave the state store.  Items are told apart within
    their window, so an old item still counts, and its copies do not, for as
    long as its window is open.
    """
    grace = f"{cfg.grace_ms} milliseconds"
    records = checked_enriched(enriched_stream).filter(F.col("reject_reason").isNull())
    items = explode_items(
        records.withWatermark("timestamp", grace).select(
            "topic", "partition", "offset", "timestamp",
            F.transform("products", lambda p: F.struct(p["id"].alias("id"), p["price"].alias("price"))).alias(
                "products"
            ),
        )
    )
    win = F.window("timestamp", f"{cfg.window_ms} milliseconds")
    items = items.withColumn("w", win).dropDuplicates([*topics.RECORD_ID, "pos", "w"])
    return items.groupBy("w", "product_id").agg(
        F.max_by(F.col("price"), stream_order_key()).alias("latest_price"),
        F.sum("price").alias("total_price_paid"),
        F.count(F.lit(1)).alias("quantity"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "product_id",
        "latest_price",
        "total_price_paid",
        "quantity",
    )


def start_watermark_sales(
    enriched_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    cfg: LedgerConfig = DEFAULT,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Start the watermark-timed job; each micro-batch writes the rows it updated (running totals)."""
    writer = (
        watermark_sales(enriched_stream, cfg)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, f"{table_dir}/updates", bid))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_watermark_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The watermark-timed table: per key, the row of the latest micro-batch that updated it."""
    updates = read_batches(spark, f"{table_dir}/updates", "batch_id", "window_start", "product_id")
    measures = [c for c in SALES_COLUMNS if c not in ("window_start", "product_id")]
    latest = F.max_by(F.struct(*measures), F.col("batch_id")).alias("_row")
    return updates.groupBy("window_start", "product_id").agg(latest).select(
        "window_start", F.col("_row.window_end").alias("window_end"), "product_id",
        *[F.col(f"_row.{c}").alias(c) for c in measures if c != "window_end"],
    )


def topic_reader_batch(batch: DataFrame, batch_id: int, decode, out_dir: str) -> None:
    """Decode one micro-batch of a topic and write its records, plus the audit log."""
    batch = spread(batch).persist()
    write_batch(topics.audit_view(batch), f"{out_dir}/audit", batch_id)
    write_batch(decode(batch), f"{out_dir}/records", batch_id)
    batch.unpersist()


def start_read_orders(
    orders: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, processing_time: str | None = None
):
    """Consume the orders topic from its earliest record (or the checkpointed position) into typed orders.

    Each reader keeps its own checkpoint, so several readers of one topic
    each see every record.
    """
    writer = orders.writeStream.foreachBatch(
        lambda df, bid: topic_reader_batch(df, bid, topics.read_orders, out_dir)
    ).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def start_read_enriched_orders(
    enriched: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, processing_time: str | None = None
):
    """Consume the enriched-orders topic with its own position, decoding nested products (the order log)."""
    writer = enriched.writeStream.foreachBatch(
        lambda df, bid: topic_reader_batch(df, bid, topics.read_enriched_orders, out_dir)
    ).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()
