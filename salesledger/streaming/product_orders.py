"""A table of how many orders contain each product, kept current from the orders stream.

Each micro-batch adds the counts of its new accepted orders; the table is their
sum, joined to the catalog so that products never ordered show zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.catalog import first_listings
from salesledger.operators.enrich import first_bad_elements, passing_order_checks
from salesledger.operators.topics import RECORD_ID, decoded_orders
from salesledger.sources.sinks import exists, read_batches, write_batch
from salesledger.sources.tables import spread
from salesledger.streaming.hourly import _trigger

TABLE_NAME = "orders_per_product"


def product_orders_batch(batch: DataFrame, batch_id: int, catalog: DataFrame, table_dir: str) -> None:
    """Count the products of one micro-batch's accepted orders; an order refused for one element counts for none.

    Copies of records must be gone already.
    """
    orders = passing_order_checks(decoded_orders(spread(batch))).filter(F.col("key").isNotNull()).persist()
    refused = first_bad_elements(orders, first_listings(catalog)).select(*RECORD_ID)
    elements = orders.select(*RECORD_ID, F.explode("product_ids").alias("product_id"))
    accepted = elements.join(refused, RECORD_ID, "left_anti")
    per_order = accepted.groupBy(*RECORD_ID, "product_id").agg(F.count("*").alias("units"))
    counts = per_order.groupBy("product_id").agg(F.count("*").alias("orders"), F.sum("units").alias("units"))
    write_batch(counts, f"{table_dir}/counts", batch_id)
    orders.unpersist()


def read_product_orders(catalog: DataFrame, table_dir: str) -> DataFrame:
    """One row per listed product: ``product_id``, ``name`` of its first listing, ``orders`` and ``units``."""
    listed = first_listings(catalog).select(F.col("id").alias("product_id"), "name")
    if not exists(catalog.sparkSession, f"{table_dir}/counts"):
        return listed.select("*", F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("units"))
    # A retried micro-batch has its counts twice.
    counts = read_batches(catalog.sparkSession, f"{table_dir}/counts", "batch_id", "product_id")
    sums = counts.groupBy("product_id").agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return listed.join(sums, "product_id", "left").select("product_id", "name", zero("orders"), zero("units"))


def start_product_orders(
    orders: DataFrame,
    catalog: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    name: str = TABLE_NAME,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Start the job; ``global_temp.<name>`` shows the counts as of the latest micro-batch."""

    def run(df: DataFrame, bid: int) -> None:
        product_orders_batch(df, bid, catalog, table_dir)
        read_product_orders(catalog, table_dir).createOrReplaceGlobalTempView(name)

    read_product_orders(catalog, table_dir).createOrReplaceGlobalTempView(name)
    # Spark's streaming state drops copies of records, also those that come much later.
    writer = orders.dropDuplicates(RECORD_ID).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()
