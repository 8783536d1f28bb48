"""Streams whose results are sessions, closed hours or missing partners; all records are made up for the tests."""

import tempfile

from pyspark.sql import functions as F

from salesledger.sources.tables import stream_topic
from salesledger.streaming import hourly, sales_table, sessions, unenriched

from rows import at, enriched_records, enriched_value, product, record, topic_df

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _run(spark, files, start, *more):
    """Stream each file in a run of its own, so that every one goes on from the last one's position."""
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(files):
        rows.coalesce(1).write.parquet(f"{run}/src/part-{i:03d}")
        hourly.run_to_end(start(stream_topic(spark, f"{run}/src/*", 1), f"{run}/table", f"{run}/ckpt", available_now=True))
        yield f"{run}/table"


def test_a_late_order_joins_two_sessions(spark):
    order = lambda offset, minute, key, *prices: record(0, offset, minute * MINUTE, enriched_value("o", [product(1, p) for p in prices]), key=key)
    files = [
        [order(0, 0, "ann", 2, 3), order(1, 61, "ann", 1), order(2, 10, "bob", 4), order(3, 40, "bob"), order(4, 0, None, 9), order(5, 300, "ann", 7)],
        [order(6, 31, "ann", 5), order(0, 0, "ann", 2, 3), order(7, 0, "", 1)],  # with a copy
        [order(8, 30, "ann", 5), order(9, 61, "ann", 1), order(10, 71, "bob", 4)],
    ]
    expected = [
        [("ann", 0, 0, 1, 2, 5), ("ann", 61, 61, 1, 1, 1), ("ann", 300, 300, 1, 1, 7), ("bob", 10, 40, 2, 1, 4)],
        [("", 0, 0, 1, 1, 1), ("ann", 0, 0, 1, 2, 5), ("ann", 31, 61, 2, 2, 6), ("ann", 300, 300, 1, 1, 7), ("bob", 10, 40, 2, 1, 4)],
        [("", 0, 0, 1, 1, 1), ("ann", 0, 61, 5, 6, 17), ("ann", 300, 300, 1, 1, 7), ("bob", 10, 40, 2, 1, 4), ("bob", 71, 71, 1, 1, 4)],
    ]
    minute = lambda c: (F.unix_millis(c) / MINUTE).cast("int")
    for table_dir, rows in zip(_run(spark, [topic_df(spark, f) for f in files], sessions.start_buying_sessions), expected, strict=True):
        found = sessions.read_sessions(spark, table_dir).select("customer_id", minute("session_start"), minute("session_end"), "orders", "units", F.col("total_paid").cast("int"))
        assert sorted(map(tuple, found.collect())) == rows


def test_every_hour_is_handed_on_once(spark):
    files = [
        [(0, 0, 1000, [product(1, 1)]), (1, 0, 2000, [product(1, 2)]), (0, 1, 2 * HOUR + 5 * MINUTE, [product(2, 1)])],
        [(1, 1, HOUR + 5 * MINUTE - 1, [product(1, 3)])],  # the second partition has not left the first hour behind
        [(1, 2, 3000, [product(1, 4)]), (1, 3, HOUR + 5 * MINUTE, [product(1, 5)]), (1, 4, 4000, [product(1, 9)])],
        [(1, 5, 9 * HOUR, [product(3, 1)])],
    ]
    fed = []
    for i, table_dir in enumerate(_run(spark, [enriched_records(spark, f) for f in files], hourly.start_closed_hour_feed)):
        sales_table.feed_closed_hours(spark, table_dir, i)  # a retry adds nothing
        rows = spark.read.parquet(f"{table_dir}/closed").where(F.col("batch_id") == i)
        fed.append(sorted(map(tuple, rows.select((F.unix_millis("window_start") / HOUR).cast("int"), "product_id", "quantity").collect())))
    assert fed == [[], [], [(0, 1, 3)], [(1, 1, 2)]]


def test_orders_without_a_partner_in_time(spark):
    """Partners that are late, missing, too old, repeated, or that come before their order."""
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = [[(0, "a", 0), (1, "b", 0), (1, "b", 0), (2, "c", 0), (3, "d", 9)], [(4, "e", 5), (0, "a", 0), (5, "a", 61)], [(9, "end", 5000)]]
    partners = [[("a", 60), ("a", 10), ("b", 61), ("e", 65)], [("c", 0), ("d", 8), ("f", 1)], [("none", 5000)]]
    left, right = "topic string, partition int, offset long, customer_id string, order_id string, timestamp timestamp", "customer_id string, order_id string, timestamp timestamp"
    for i, (some, others) in enumerate(zip(orders, partners, strict=True)):
        spark.createDataFrame([("orders", 0, o, "ann", name, at(DAY + m * MINUTE)) for o, name, m in some], left).coalesce(1).write.parquet(f"{run}/orders/{i}")
        spark.createDataFrame([("ann", name, at(DAY + m * MINUTE)) for name, m in others], right).coalesce(1).write.parquet(f"{run}/partners/{i}")
        sides = [spark.readStream.schema(s).parquet(f"{run}/{name}/*") for name, s in (("orders", left), ("partners", right))]
        hourly.run_to_end(unenriched.start_unenriched_orders(*sides, f"{run}/found", f"{run}/ckpt", available_now=True, latest="2 hours"))
    found = spark.read.parquet(f"{run}/found").collect()
    assert sorted(r.offset for r in found) == [1, 3, 5]
