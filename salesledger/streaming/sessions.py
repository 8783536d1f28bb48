"""Customers' buying sessions, kept current from the enriched stream.

A session is a customer's orders with no more than half an hour between them.
Sessions add up like orders do, so a micro-batch first joins its own orders to
sessions, hour by hour, and then only joins those to the ones that the table has
of the same customers.  No order is too late: one that comes between two sessions
makes them one.

The table is a folder that is only added to.  A revised session is written again
and that of the latest micro-batch counts; one that became part of another is
written again without orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.functions.time import window_start
from salesledger.operators.items import checked_enriched
from salesledger.operators.topics import RECORD_ID
from salesledger.sources.sinks import exists, write_batch
from salesledger.streaming.hourly import _trigger

GAP = "INTERVAL 30 MINUTES"
TABLE_NAME = "buying_sessions"
SESSION = ["customer_id", "session_start", "session_end", "orders", "units", "total_paid"]


def customer_orders(enriched: DataFrame) -> DataFrame:
    """Each valid enriched record with a customer as a session of one order (copies not yet removed)."""
    valid = checked_enriched(enriched).where("reject_reason is null and key is not null")
    paid = F.aggregate("products", F.lit(0).cast("decimal(28,2)"), lambda sum, p: (sum + p["price"]).cast("decimal(28,2)"))
    return valid.select(
        *RECORD_ID, "customer_id", F.col("timestamp").alias("session_start"), F.col("timestamp").alias("session_end"),
        F.lit(1).cast("long").alias("orders"), F.size("products").cast("long").alias("units"), paid.alias("total_paid"),
    )


def _numbered(sessions: DataFrame, *within: str) -> DataFrame:
    """Number the sessions per customer (and ``within``) so that those no more than the gap apart share a number."""
    in_order = Window.partitionBy("customer_id", *within).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("session_start") > reach + F.expr(GAP)).cast("int"), F.lit(1))
    return sessions.withColumn("begins", begins).withColumn("number", F.sum("begins").over(in_order)).drop("begins")


def _joined(sessions: DataFrame, *group: str) -> DataFrame:
    add = lambda c, kind: F.sum(c).cast(kind).alias(c)
    return sessions.groupBy("customer_id", *group).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        add("orders", "long"), add("units", "long"), add("total_paid", "decimal(28,2)"),
    )


def read_sessions(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The sessions as of now, or as the micro-batch ``before`` found them."""
    rows = spark.read.parquet(f"{table_dir}/sessions")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    latest = [F.max_by(c, "batch_id").alias(c) for c in SESSION[2:]]
    return rows.groupBy(*SESSION[:2]).agg(*latest).where("orders > 0")


def sessions_batch(orders: DataFrame, batch_id: int, table_dir: str) -> None:
    """Join a micro-batch of :func:`customer_orders`, without copies, to the sessions so far."""
    spark = orders.sparkSession
    # A customer who orders all the time has at most three sessions an hour left after this.
    hourly = orders.withColumn("hour", window_start(F.col("session_start")))
    new = _joined(_numbered(hourly, "hour"), "hour", "number").select(*SESSION, F.lit(True).alias("new")).persist()
    sessions = new
    if exists(spark, f"{table_dir}/sessions"):
        held = read_sessions(spark, table_dir, batch_id).join(new.select("customer_id").distinct(), "customer_id", "left_semi")
        sessions = new.unionByName(held.withColumn("new", F.lit(False)))
    whole = Window.partitionBy("customer_id", "number")
    grown = _numbered(sessions).withColumn("grown", F.max("new").over(whole)).withColumn("first", F.min("session_start").over(whole))
    grown = grown.where("grown").persist()
    gone = grown.where("not new and session_start > first").select(*SESSION[:3], *[F.lit(0).cast(grown.schema[c].dataType).alias(c) for c in SESSION[3:]])
    write_batch(_joined(grown, "number").select(SESSION).unionByName(gone), f"{table_dir}/sessions", batch_id)
    grown.unpersist()
    new.unpersist()


def start_buying_sessions(
    enriched_stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = False, processing_time: str | None = None
):
    """Start the job that keeps the sessions at ``table_dir`` current; Spark's streaming state drops copies of records."""
    orders = customer_orders(enriched_stream).dropDuplicates(RECORD_ID)
    writer = orders.writeStream.foreachBatch(lambda df, bid: sessions_batch(df, bid, table_dir))
    return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, processing_time).start()
