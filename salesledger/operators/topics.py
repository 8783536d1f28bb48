"""Consuming the captured topics: record identity, decoding, and the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.json import (
    evaluate_once,
    parse_enriched,
    parse_order,
    typed_enriched,
    typed_order,
    utf8_text,
    utf8_text_replacing,
)

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows equal in (topic, partition, offset) are copies of one record."""
    return records.dropDuplicates(RECORD_ID)


def cutover_offsets(records: DataFrame, cutover: dt.datetime) -> DataFrame:
    """Per topic partition, ``first_live``: the first offset whose time is at or after ``cutover``, or the one after the last."""
    live = F.when(F.col("timestamp") >= F.lit(cutover), F.col("offset"))
    return records.groupBy("topic", "partition").agg(F.coalesce(F.min(live), F.max("offset") + 1).alias("first_live"))


def before_cutover(records: DataFrame, first_live: DataFrame) -> DataFrame:
    """The records that come before the live ones of their topic partition (see :func:`cutover_offsets`)."""
    both = records.join(first_live, ["topic", "partition"])
    return both.filter("offset < first_live").select(*records.columns)


def after_cutover(records: DataFrame, first_live: DataFrame) -> DataFrame:
    """The live records, also those of topic partitions that are new since."""
    both = records.join(first_live, ["topic", "partition"], "left")
    return both.filter("first_live is null or offset >= first_live").select(*records.columns)


def decoded_orders(records: DataFrame) -> DataFrame:
    """Order topic rows with the key as text and the value decoded (copies not yet removed)."""
    rows = records.select("topic", "partition", "offset", "timestamp", "key", "value")
    rows = evaluate_once(rows, parse_order(utf8_text(F.col("value"))), "_json")
    return rows.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        utf8_text_replacing(F.col("key")).alias("customer_id"),
        typed_order(F.col("_json")).alias("_order"),
    ).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "customer_id",
        F.col("_order.order_id").alias("order_id"),
        F.col("_order.product_ids").alias("product_ids"),
        F.col("_order.malformed").alias("malformed"),
    )


def decoded_enriched(records: DataFrame, with_digest: bool = False) -> DataFrame:
    """Enriched topic rows with the value decoded (copies not yet removed).

    ``with_digest`` adds the SHA-256 of the value as it was sent.
    """
    rows = records.select("topic", "partition", "offset", "timestamp", "key", "value")
    rows = evaluate_once(rows, parse_enriched(utf8_text(F.col("value"))), "_json")
    if with_digest:
        rows = rows.withColumn("digest", F.sha2("value", 256))
    rows = evaluate_once(rows.drop("value"), typed_enriched(F.col("_json")), "_order")
    return rows.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        utf8_text_replacing(F.col("key")).alias("customer_id"),
        F.col("_order.order_id").alias("order_id"),
        F.col("_order.products").alias("products"),
        F.col("_order.malformed").alias("malformed"),
        *(["digest"] if with_digest else []),
    )


def read_orders(order_topic: DataFrame) -> DataFrame:
    """Distinct records of the orders stream with envelope and typed order."""
    return distinct_records(decoded_orders(order_topic)).select(
        "partition", "offset", "timestamp", "customer_id", "order_id", "product_ids", "malformed"
    )


def read_enriched_orders(enriched_topic: DataFrame) -> DataFrame:
    """Distinct records of the enriched-orders stream with envelope and nested products."""
    return distinct_records(decoded_enriched(enriched_topic)).select(
        "partition", "offset", "timestamp", "customer_id", "order_id", "products", "malformed"
    )


def audit_view(records: DataFrame) -> DataFrame:
    """Audit rows of consumed records, whatever their content (copies not yet removed)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text_replacing(F.col("key")).alias("customer_id"),
        utf8_text_replacing(F.col("value")).alias("payload"),
    )


def audit_records(*topics: DataFrame) -> DataFrame:
    """One audit row per distinct record of every given topic."""
    rows = None
    for t in topics:
        view = audit_view(t)
        rows = view if rows is None else rows.unionByName(view)
    return distinct_records(rows)
