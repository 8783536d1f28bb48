"""Every report and job as a function of (spark, base_dir).

``base_dir`` holds the input tables as ``<name>.parquet``: order_submissions,
order_topic, enriched_topic, product_catalog and sales_requests.  Each
function reads what it needs and returns a DataFrame; jobs that write
(quarantine, topics, the sales table) put their output in a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.config import DEFAULT
from salesledger.operators import catalog as cat_ops
from salesledger.operators import baskets, enrich, intake, items, lookup, prices, quality, sales, spend, summaries, topics, totals
from salesledger.plans import replay
from salesledger.plans.topic_sales import staged_topic_hourly_sales
from salesledger.sources.sinks import append_to_topic, new_run_dir, topic_dir, written
from salesledger.streaming.sales_table import TABLE_NAME
from salesledger.sources.tables import read_catalog, read_requests, read_submissions, read_topic, table_path


#: Partitions of the orders stream that is published to.
PARTITIONS = 2


def _subs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_submissions(spark, table_path(base_dir, "order_submissions"))


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, table_path(base_dir, "order_topic"))


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, table_path(base_dir, "enriched_topic"))


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(base_dir, "product_catalog"))


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One listing per product, for joins."""
    return cat_ops.reduced_catalog(_catalog(spark, base_dir))


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_requests(spark, table_path(base_dir, "sales_requests"))


def _written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, to keep it and to use it more than once."""
    return written(df, new_run_dir(df.sparkSession, job))


# Intake
def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order per submission, with a flag for bodies that cannot be read."""
    return intake.ingest_orders(_subs(spark, base_dir))


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each submission's refusal reason, or null when it passes the order checks."""
    return intake.validate_orders(_subs(spark, base_dir))


def publish_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the accepted submissions to the orders stream, as records with customer key and JSON value."""
    records = intake.as_topic_records(intake.publish_orders(_subs(spark, base_dir)), PARTITIONS)
    sent = append_to_topic(records, topic_dir(spark, DEFAULT.orders_topic))
    return sent.select(F.col("offset").alias("seq"), "key", "value", "topic", "timestamp")


# Topics
def audit_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the audit table: one row per distinct record of both streams, whatever its content."""
    return _written(topics.audit_records(_orders(spark, base_dir), _enriched(spark, base_dir)), "audit_records")


# Catalog and enrichment
def lookup_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog id's first listing (lowest catalog_pos)."""
    return cat_ops.lookup_product(_catalog(spark, base_dir))


def catalog_duplicate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids listed more than once: how often, which listing wins, whether they disagree."""
    return cat_ops.catalog_duplicate_listings(_catalog(spark, base_dir))


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable order records with each id replaced by its product, or null when unlisted."""
    return enrich.enrich_orders(_orders(spark, base_dir), _listings(spark, base_dir))


def reject_unknown_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the order records that enrichment withholds, with reason and first unknown id."""
    withheld = enrich.reject_unknown_products(_orders(spark, base_dir), _listings(spark, base_dir))
    return _written(withheld, "reject_unknown_products")


def publish_enriched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the fully enriched orders to the enriched-orders stream."""
    records = enrich.publish_enriched_orders(_orders(spark, base_dir), _listings(spark, base_dir))
    return append_to_topic(records, topic_dir(spark, DEFAULT.enriched_topic))


def unknown_product_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids orders reference but the catalog lacks, with order and unit counts."""
    return quality.unknown_product_report(_orders(spark, base_dir), _listings(spark, base_dir))


# Items and the sales fold
def validate_enriched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct enriched record's refusal reason, or null when it can be folded; refused ones are quarantined."""
    verdicts = _written(items.validate_enriched_orders(_enriched(spark, base_dir)), "validate_enriched_orders")
    _written(verdicts.where("reject_reason IS NOT NULL"), "enriched_quarantine")
    return verdicts


def explode_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product occurrence of each valid enriched order."""
    return items.explode_order_items(_enriched(spark, base_dir))


def assign_hourly_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item with its epoch-aligned one-hour window."""
    return items.assign_hourly_window(_enriched(spark, base_dir))


def apply_grace_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's stream time and on-time verdict under the five-minute grace."""
    return items.grace_verdicts(_judged(spark, base_dir, "apply_grace_period"))


def sales_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per product and hour (no lateness cut)."""
    return sales.sales_quantity(_enriched(spark, base_dir))


def sales_total_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total paid per product and hour (no lateness cut)."""
    return sales.sales_total_paid(_enriched(spark, base_dir))


def sales_latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price of the last processed item per product and hour (no lateness cut)."""
    return sales.sales_latest_price(_enriched(spark, base_dir))


def hourly_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly per-product fold of quantity, total paid and latest price."""
    return sales.hourly_product_sales(_enriched(spark, base_dir))


def _judged(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Items of the enriched stream judged by the grace rule, from records decoded once and staged."""
    staged = replay.stage_records(_enriched(spark, base_dir), f"{new_run_dir(spark, job)}/staged")
    return items.judge_records(staged)


def late_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, late items and greatest delay per topic partition and hour."""
    return quality.lateness_by_hour(_judged(spark, base_dir, "late_item_counts"))


# Money and prices


def customer_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each customer paid per day and per month."""
    return spend.customer_daily_spend(_enriched(spark, base_dir))


def resent_order_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The part of each product's hourly sales that comes from orders delivered again."""
    return spend.resent_order_sales(_written(spend.sent_records(_enriched(spark, base_dir)), "resent_order_sales"))


def enriched_vs_catalog_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the prices copied into orders lie from today's catalog, per product and hour."""
    return prices.price_drift(_enriched(spark, base_dir), _listings(spark, base_dir))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's periods of equal price, from what customers were charged."""
    return prices.price_history(_enriched(spark, base_dir))


def order_replay_at_past_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders stream enriched at the prices charged when each order was placed."""
    orders = enrich.order_enrichment(_orders(spark, base_dir), _listings(spark, base_dir))
    charged = prices.charged_prices(_enriched(spark, base_dir))
    job = "order_replay_at_past_prices"
    return prices.at_past_prices(_written(orders, job), _written(charged, job))


def sales_totals_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sales by product, by customer, by day and overall, in one report."""
    return totals.sales_totals_by_level(_enriched(spark, base_dir))


def hourly_best_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-selling products of every hour."""
    return totals.hourly_best_sellers(_enriched(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products that most often stand in the same orders as each product, to recommend them."""
    return baskets.products_bought_together(_written(baskets.order_baskets(_enriched(spark, base_dir)), "order_baskets"))


def buyers_and_prices_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different buyers and typical prices for every requested period, from a written table of summaries."""
    kept = _written(summaries.sales_summaries(_enriched(spark, base_dir)), "sales_summaries")
    return summaries.buyers_and_prices_by_period(kept, _requests(spark, base_dir))


# The hourly sales table and its reads
def hourly_sales_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the hourly sales table (in a fresh folder) with a replay of the enriched stream."""
    return replay.run_hourly_sales_backfill(
        _enriched(spark, base_dir), new_run_dir(spark, "hourly_sales_backfill"), TABLE_NAME
    )


def _sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly sales table, written once by the backfill and read back for the lookups."""
    return replay.run_hourly_sales_backfill(_enriched(spark, base_dir), new_run_dir(spark, "hourly_sales"))


def lookup_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent hourly window of every product asked for."""
    return lookup.lookup_product_sales(_sales_table(spark, base_dir), _requests(spark, base_dir))


def fetch_sales_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per range request, the product's windows starting within the range, oldest first."""
    return lookup.fetch_sales_windows(_sales_table(spark, base_dir), _requests(spark, base_dir))


def sales_request_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request answered: latest window, or windows within the range."""
    return lookup.sales_request_answers(_sales_table(spark, base_dir), _requests(spark, base_dir))


def sales_answers_at_request_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request answered from the sales table as it stood when the request was made."""
    job = "sales_answers_at_request_time"
    steps = _written(lookup.sales_steps(_judged(spark, base_dir, job)), job)
    return lookup.sales_answers_at_request_time(steps, _requests(spark, base_dir))


def latest_sales_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product's most recent hourly window."""
    return lookup.latest_sales_snapshot(_sales_table(spark, base_dir))


# End to end
def order_to_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay submissions end to end, writing quarantine and sales table to a fresh folder."""
    return replay.run_order_to_hourly_sales(
        _subs(spark, base_dir), _listings(spark, base_dir), new_run_dir(spark, "order_to_hourly_sales")
    )


def order_topic_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the orders-stream-to-sales job (same result as the stream's final table)."""
    return staged_topic_hourly_sales(
        _orders(spark, base_dir), _listings(spark, base_dir), f"{new_run_dir(spark, 'order_topic_hourly_sales')}/staged"
    )


# Data quality
def _decoded_orders(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """The distinct records of the orders topic, decoded once for all the checks of a report."""
    return _written(topics.distinct_records(topics.decoded_orders(_orders(spark, base_dir))), job)


def order_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused records per stage, reason and hour."""
    return quality.order_reject_counts(
        _subs(spark, base_dir), _decoded_orders(spark, base_dir, "order_reject_counts"), _listings(spark, base_dir), _enriched(spark, base_dir)
    )


def intake_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input, accepted and refused counts of every stage."""
    job = "intake_reconciliation"
    checked = _written(items.checked_prices(_enriched(spark, base_dir)), job)
    return quality.intake_reconciliation(_subs(spark, base_dir), _decoded_orders(spark, base_dir, job), _listings(spark, base_dir), checked)
