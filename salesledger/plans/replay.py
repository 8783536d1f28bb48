"""Batch replays: submissions end to end, and the enriched stream into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions import reasons
from salesledger.functions.time import submission_key
from salesledger.operators.catalog import first_listings
from salesledger.operators.intake import checked_submissions
from salesledger.operators.items import clocked_records, explode_items
from salesledger.operators.sales import fold_hourly
from salesledger.sources.sinks import written
from salesledger.streaming import sales_table


def priced_items(checked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items of submissions that pass the checks and have a customer, with their listing's price.

    ``_price`` is null where there is none, ``_listed`` where the id is not listed at all.
    """
    orders = checked.filter(F.col("reject_reason").isNull() & F.col("customer_id").isNotNull())
    items = orders.select("seq", "ts", F.posexplode("product_ids").alias("pos", "product_id"))
    listings = first_listings(catalog).select(
        F.col("id").alias("product_id"), F.col("price").alias("_price"), F.lit(True).alias("_listed")
    )
    return items.join(listings, "product_id", "left")


def _first_bad_items(priced_items: DataFrame) -> DataFrame:
    """Per submission, its first element that is null, unlisted or listed without a price."""
    bad = priced_items.filter(F.col("_price").isNull()).select(
        "seq",
        "pos",
        "product_id",
        F.when(F.col("product_id").isNull(), F.lit(reasons.NULL_PRODUCT_ID))
        .when(F.col("_listed").isNull(), F.lit(reasons.UNKNOWN_PRODUCT))
        .otherwise(F.lit(reasons.UNPRICED_PRODUCT))
        .alias("reason"),
    )
    return bad.groupBy("seq").agg(
        F.min("pos").alias("pos"),
        F.min_by("product_id", "pos").alias("product_id"),
        F.min_by("reason", "pos").alias("reject_reason"),
    )


def submission_sales(priced: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Hourly sales over every accepted submission, given its :func:`priced_items`, with no lateness cut.

    An order is withheld when any element is null, unlisted or listed without a price.
    Only the withheld submissions (normally few) are collected per order; the good items
    are filtered against them with an anti-join that adaptive execution broadcasts when
    that set is measured small, so items are not shuffled by order as well.
    """
    bad = _first_bad_items(priced).select("seq")
    good = priced.filter(F.col("_price").isNotNull()).join(bad, "seq", "left_anti")
    good = good.select("seq", "pos", "product_id", F.col("_price").alias("price"), F.col("ts").alias("timestamp"))
    return fold_hourly(good, submission_key(F.col("seq"), F.col("pos")), cfg)


def withheld_submissions(checked: DataFrame, priced: DataFrame) -> DataFrame:
    """Quarantine of the submissions replay: every withheld submission with its reason."""
    columns = ["seq", "customer_id", "body", "ts"]
    reason = F.coalesce("reject_reason", F.when(F.col("customer_id").isNull(), F.lit(reasons.MISSING_CUSTOMER_ID)))
    refused = checked.select(*columns, reason.alias("reject_reason"), F.lit(None).cast("bigint").alias("product_id"))
    bad = _first_bad_items(priced).join(checked.select(*columns), "seq").select(*columns, "reject_reason", "product_id")
    return refused.filter(F.col("reject_reason").isNotNull()).unionByName(bad)


def run_order_to_hourly_sales(
    submissions: DataFrame, catalog: DataFrame, out_dir: str, cfg: LedgerConfig = DEFAULT
) -> DataFrame:
    """Replay submissions end to end: write the quarantine and the hourly sales table.

    Submissions are parsed once and priced once; both steps go to new folders under
    ``out_dir`` too.  Returns the sales table read back.
    """
    checked = written(checked_submissions(submissions), f"{out_dir}/checked")
    priced = written(priced_items(checked, catalog), f"{out_dir}/priced")
    written(withheld_submissions(checked, priced), f"{out_dir}/quarantine")
    return written(submission_sales(priced, cfg), f"{out_dir}/hourly_sales")


def run_hourly_sales_backfill(
    enriched_topic: DataFrame, table_dir: str, name: str | None = None, cfg: LedgerConfig = DEFAULT
) -> DataFrame:
    """Replay enriched records into a new hourly sales table at ``table_dir`` and return the table.

    Applies the exact per-record grace rule.  This is the table that
    :mod:`salesledger.streaming.hourly` keeps current, so a stream can carry on in
    it: it neither reopens a window nor counts a loaded record again.  With a
    ``name``, the view of that name shows this table from now on, in place of what
    it showed before.
    """
    items = explode_items(clocked_records(enriched_topic))
    sales_table.add_items(items, table_dir, sales_table.LOADED, cfg)
    if name:
        sales_table.name_table(enriched_topic.sparkSession, table_dir, name, cfg)
    return sales_table.read_hourly_sales(enriched_topic.sparkSession, table_dir, cfg)


def stage_records(enriched_topic: DataFrame, folder: str) -> DataFrame:
    """Decode the enriched stream once: write its item-carrying records compactly, return them read back."""
    return written(clocked_records(enriched_topic), folder)
