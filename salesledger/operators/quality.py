"""Data-quality reports: refusals over time, unknown products, reconciliation and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import window_start
from salesledger.operators.catalog import first_listings
from salesledger.operators.enrich import decodable_orders, refused_decoded
from salesledger.operators.intake import checked_submissions
from salesledger.operators.items import checked_enriched, graced_items, judge_records
from salesledger.operators.topics import RECORD_ID, distinct_records

HOUR_MS = 3_600_000


def order_reject_counts(
    submissions: DataFrame, orders: DataFrame, catalog: DataFrame, enriched_topic: DataFrame
) -> DataFrame:
    """Refused records per stage, reason and hour, across intake, enrichment and aggregation.

    ``orders`` holds the distinct decoded records of the orders topic; it is
    read several times, so give a written table.
    """
    intake = checked_submissions(submissions).filter(F.col("reject_reason").isNotNull()).select(
        F.lit("intake").alias("stage"), "reject_reason", F.col("ts").alias("at")
    )
    enrichment = refused_decoded(orders, catalog).select(
        F.lit("enrichment").alias("stage"), "reject_reason", F.col("timestamp").alias("at")
    )
    aggregation = distinct_records(checked_enriched(enriched_topic)).filter(
        F.col("reject_reason").isNotNull()
    ).select(F.lit("aggregation").alias("stage"), "reject_reason", F.col("timestamp").alias("at"))
    rows = intake.unionByName(enrichment).unionByName(aggregation)
    return rows.groupBy("stage", "reject_reason", window_start(F.col("at"), HOUR_MS).alias("hour")).agg(
        F.count(F.lit(1)).alias("records")
    )


def unknown_product_report(order_topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids that decodable orders reference but the catalog lacks: orders, occurrences, first seen.

    Copies are removed per record first.  Counting per (id, record) then
    runs on that shuffle's partitioning, and the count per id is a partial
    aggregate, so a hot id is summed up inside every task.  Only then is
    the one-row-per-id result anti-joined with the catalog, so no join
    partition is skewed.
    """
    records = distinct_records(decodable_orders(order_topic))
    items = records.select(*RECORD_ID, "timestamp", F.explode("product_ids").alias("product_id")).filter(
        F.col("product_id").isNotNull()
    )
    per_record = items.groupBy("product_id", *RECORD_ID).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("timestamp")
    )
    per_id = per_record.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").cast("bigint").alias("occurrences"),
        F.min("timestamp").alias("first_seen"),
    )
    # A left join and a null test, not an anti-join: Catalyst would push an anti-join
    # below the aggregates, back onto every item.
    listed = first_listings(catalog).select(F.col("id").alias("product_id"), F.lit(True).alias("_listed"))
    return per_id.join(listed, "product_id", "left").filter(F.col("_listed").isNull()).drop("_listed")


def intake_reconciliation(
    submissions: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    checked: DataFrame,
    cfg: LedgerConfig = DEFAULT,
) -> DataFrame:
    """Input, accepted and refused counts of each stage; refused = input - accepted everywhere.

    ``orders`` is as in :func:`order_reject_counts`, ``checked`` the enriched stream as
    :func:`salesledger.operators.items.checked_prices` gives it.  It is read three times, so write it first.
    """
    intake = checked_submissions(submissions).agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
    ).select(F.lit("intake").alias("stage"), "*")
    records = orders.select(F.lit(1).alias("_in"), F.lit(0).alias("_out"))
    refused = refused_decoded(orders, catalog).select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    enrichment = records.unionByName(refused).agg(
        F.sum("_in").alias("input_count"), (F.sum("_in") - F.sum("_out")).alias("accepted")
    ).select(F.lit("enrichment").alias("stage"), "*")
    aggregation = distinct_records(checked.select(*RECORD_ID, "reject_reason")).agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
    ).select(F.lit("aggregation").alias("stage"), "*")
    items = judge_records(checked.where("reject_reason is null and size(products) > 0").drop("reject_reason"), cfg).agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("on_time")).alias("accepted"),
    ).select(F.lit("items").alias("stage"), "*")
    stages = intake.unionByName(enrichment).unionByName(aggregation).unionByName(items)
    return stages.select(
        "stage",
        F.col("input_count").cast("bigint").alias("input_count"),
        F.col("accepted").cast("bigint").alias("accepted"),
        (F.col("input_count") - F.col("accepted")).cast("bigint").alias("refused"),
    )


def late_item_counts(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per topic partition and hour: items, items late under the grace rule, greatest delay in ms."""
    return lateness_by_hour(graced_items(enriched_topic, cfg))


def lateness_by_hour(items: DataFrame) -> DataFrame:
    """:func:`late_item_counts` from items already judged by the grace rule."""
    delay = F.unix_millis(F.col("stream_time")) - F.unix_millis(F.col("timestamp"))
    return items.groupBy("partition", "window_start").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(~F.col("on_time")).alias("late"),
        F.greatest(F.max(delay), F.lit(0)).cast("bigint").alias("max_delay_ms"),
    )
