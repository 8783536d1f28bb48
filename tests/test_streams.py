"""Streaming jobs: several micro-batches, a restart from the checkpoint, a retried batch.

Records are made up for the tests.
"""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from salesledger.config import LedgerConfig
from salesledger.operators import sales
from salesledger.operators.topics import before_cutover, cutover_offsets
from salesledger.plans import from_tables
from salesledger.plans.replay import run_hourly_sales_backfill
from salesledger.sources.tables import stream_topic
from salesledger.streaming import hourly, product_orders, sales_table
from salesledger.streaming.flows import read_watermark_sales, start_watermark_sales

from rows import at, catalog_df, enriched_records, product, record, topic_df


def table(df):
    out = df.select(
        F.unix_millis("window_start").alias("ws"), "product_id", "latest_price", "total_price_paid", "quantity"
    ).collect()
    return sorted(tuple(r) for r in out)


# (partition, offset, ms, products); offsets rise per partition across files, as a topic delivers them.
FILES = [
    [(0, 0, 1000, [product(1, 20)]), (1, 0, 5000, [product(2, 7)]), (0, 1, 3_000_000, [product(1, 10), product(2, 1)])],
    [(0, 2, 3_899_999, [product(1, 5)]), (1, 1, 3_700_000, [product(2, 8)])],
    [(0, 3, 2000, [product(1, 99)]), (0, 4, 3_900_000, [product(3, 1)]), (1, 2, 6000, [product(2, 9)])],
    [(0, 5, 2500, [product(1, 1)]), (0, 5, 2500, [product(1, 1)]), (1, 3, 3_910_000, [product(2, 3)])],
]


def _write_files(spark, folder, files, first=0):
    for i, recs in enumerate(files, start=first):
        enriched_records(spark, recs).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def _all(spark, files):
    return enriched_records(spark, [r for f in files for r in f])


def test_materialized_table_equals_batch_replay_across_restart(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir, table_dir, ckpt = f"{run}/src", f"{run}/table", f"{run}/ckpt"
    _write_files(spark, src_dir, FILES[:2])
    stream = stream_topic(spark, f"{src_dir}/*", max_files_per_trigger=1)
    hourly.run_to_end(hourly.start_materialize_hourly_sales(stream, table_dir, ckpt, available_now=True))
    partial = table(sales_table.read_hourly_sales(spark, table_dir))
    assert partial == table(sales.hourly_sales_with_grace(_all(spark, FILES[:2])))

    _write_files(spark, src_dir, FILES[2:], first=2)
    stream = stream_topic(spark, f"{src_dir}/*", max_files_per_trigger=1)
    hourly.run_to_end(hourly.start_materialize_hourly_sales(stream, table_dir, ckpt, available_now=True))
    final = table(sales_table.read_hourly_sales(spark, table_dir))
    assert final == table(sales.hourly_sales_with_grace(_all(spark, FILES)))
    first_window = [r for r in final if r[0] == 0 and r[1] == 1][0]
    # 20, 10 and 99 count (the clock is at 1:04:59.999 when 99 arrives); the price-1 item at offset 5
    # arrives after the clock reached 1:05 and is late, in its own micro-batch.
    assert first_window[2:] == (Decimal("99.00"), Decimal("129.00"), 3)


def test_retried_batch_never_counts_twice(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table_dir = f"{run}/table"
    batch = enriched_records(spark, FILES[0])
    hourly.enriched_batch(batch, 0, table_dir)
    hourly.enriched_batch(batch, 0, table_dir)
    assert table(sales_table.read_hourly_sales(spark, table_dir)) == table(sales.hourly_sales_with_grace(batch))


def test_offset_slices_do_not_change_the_stream_result(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = f"{run}/src"
    _write_files(spark, src_dir, FILES)
    stream = stream_topic(spark, f"{src_dir}/*", max_files_per_trigger=2)
    q = hourly.start_materialize_hourly_sales(
        stream, f"{run}/table", f"{run}/ckpt", LedgerConfig(offset_slice=2), available_now=True
    )
    hourly.run_to_end(q)
    assert table(sales_table.read_hourly_sales(spark, f"{run}/table")) == table(
        sales.hourly_sales_with_grace(_all(spark, FILES))
    )


def test_watermark_stream_keeps_every_on_time_item(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = f"{run}/src"
    _write_files(spark, src_dir, FILES[:1])
    stream = stream_topic(spark, f"{src_dir}/*", max_files_per_trigger=1)
    hourly.run_to_end(start_watermark_sales(stream, f"{run}/table", f"{run}/ckpt", available_now=True))
    assert table(read_watermark_sales(spark, f"{run}/table")) == table(sales.hourly_product_sales(_all(spark, FILES[:1])))


def _orders_capture(spark, folder):
    """A small orders topic capture: accepted, unknown-product, keyless and broken records (all made up)."""
    from rows import at, catalog_df, record, topic_df

    rows = [
        record(0, 0, 1000, '{"orderId":"a","productIds":[1,2,2]}', topic="orders"),
        record(0, 1, 2000, '{"orderId":"b","productIds":[1,99]}', topic="orders"),
        record(1, 0, 3000, '{"orderId":"c","productIds":[2]}', key=None, topic="orders"),
        record(1, 1, 4000, '{"orderId":"d","productIds":[]}', topic="orders"),
        record(1, 2, 5000, "{bad", topic="orders"),
        record(1, 3, 6000, '{"orderId":"e","productIds":[3]}', topic="orders"),
    ]
    topic_df(spark, rows).coalesce(1).write.parquet(f"{folder}/part-000")
    return catalog_df(spark, [(1, "One", 1.25, 1), (2, "Two", 2.5, 2), (3, "Three", 4, 3)])


def test_enrichment_time_sales_count_every_accepted_item_in_the_hour_of_enrichment(spark):
    import datetime as dt

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    catalog = _orders_capture(spark, f"{run}/src")
    started = dt.datetime.now(dt.timezone.utc)
    q = hourly.start_enrichment_time_sales(
        stream_topic(spark, f"{run}/src/*"), catalog, f"{run}/table", f"{run}/ckpt", available_now=True
    )
    hourly.run_to_end(q)
    ended = dt.datetime.now(dt.timezone.utc)
    rows = table(sales_table.read_hourly_sales(spark, f"{run}/table"))
    per_product = {}
    for ws, pid, latest, total, qty in rows:
        assert int(started.timestamp() * 1000) // 3_600_000 * 3_600_000 <= ws <= int(ended.timestamp() * 1000)
        prev = per_product.get(pid, (None, Decimal(0), 0))
        per_product[pid] = (latest, prev[1] + total, prev[2] + qty)
    # Accepted: a (1, 2, 2) and e (3); b has an unknown id, c has no key, the broken record is refused.
    assert {p: v[1:] for p, v in per_product.items()} == {
        1: (Decimal("1.25"), 1),
        2: (Decimal("5.00"), 2),
        3: (Decimal("4.00"), 1),
    }


def test_topic_reader_resumes_from_its_position(spark):
    from salesledger.operators import topics
    from salesledger.sources.sinks import read_batches
    from salesledger.streaming.flows import start_read_enriched_orders

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = f"{run}/src"
    for files, first in ((FILES[:2], 0), (FILES[2:], 2)):
        _write_files(spark, src_dir, files, first)
        stream = stream_topic(spark, f"{src_dir}/*", max_files_per_trigger=1)
        hourly.run_to_end(start_read_enriched_orders(stream, f"{run}/out", f"{run}/ckpt", available_now=True))
    got = read_batches(spark, f"{run}/out/records", "partition", "offset").drop("batch_id")
    # Every file is read once across the restart; the copy inside the last file collapses.
    assert got.count() == topics.read_enriched_orders(_all(spark, FILES)).count()
    assert sorted(r["batch_id"] for r in read_batches(spark, f"{run}/out/records", "batch_id").collect()) == [0, 1, 2, 3]


def test_watermark_moves_per_micro_batch_while_the_exact_rule_is_per_record(spark):
    # One micro-batch: the clock passes 1:05 at offset 1, so the item at offset 2 is late under the
    # per-record rule, while Spark's watermark only moves after the micro-batch and keeps it.
    recs = [(0, 0, 1000, [product(1, 1)]), (0, 1, 3_900_000, [product(2, 1)]), (0, 2, 2000, [product(1, 1)])]
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_files(spark, f"{run}/src", [recs])
    stream = stream_topic(spark, f"{run}/src/*")
    hourly.run_to_end(start_watermark_sales(stream, f"{run}/wm", f"{run}/ckpt-wm", available_now=True))
    hourly.run_to_end(
        hourly.start_materialize_hourly_sales(
            stream_topic(spark, f"{run}/src/*"), f"{run}/exact", f"{run}/ckpt-exact", available_now=True
        )
    )
    wm = {(r[0], r[1]): r[4] for r in table(read_watermark_sales(spark, f"{run}/wm"))}
    exact = {(r[0], r[1]): r[4] for r in table(sales_table.read_hourly_sales(spark, f"{run}/exact"))}
    assert wm[(0, 1)] == 2
    assert exact[(0, 1)] == 1


def test_named_table_shows_every_micro_batch(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    units = lambda: spark.sql("SELECT sum(quantity) FROM sold").first()[0]
    sales_table.name_table(spark, f"{run}/table", "sold")
    assert units() is None  # nothing was written yet
    for upto, expected in ((1, 4), (2, 6)):
        _write_files(spark, f"{run}/src", FILES[upto - 1 : upto], first=upto)
        stream = stream_topic(spark, f"{run}/src/*", max_files_per_trigger=1)
        q = hourly.start_materialize_hourly_sales(stream, f"{run}/table", f"{run}/ckpt", available_now=True, name="sold")
        hourly.run_to_end(q)
        assert units() == expected


def test_stream_and_replay_keep_one_table(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current = lambda: table(spark.table("kept_sales"))
    # The stream's first batch, a replay that replaces it, and the stream again with copies of what was loaded.
    sales_table.name_table(spark, f"{run}/old", "kept_sales")
    hourly.enriched_batch(enriched_records(spark, [(0, 9, 1000, [product(7, 7)])]), 0, f"{run}/old")
    assert current() == [(0, 7, Decimal("7.00"), Decimal("7.00"), 1)]
    table_dir = f"{run}/new"
    run_hourly_sales_backfill(_all(spark, FILES[:2]), table_dir, "kept_sales")
    assert current() == table(sales.hourly_sales_with_grace(_all(spark, FILES[:2])))
    for i in (1, 2, 3):
        hourly.enriched_batch(enriched_records(spark, FILES[i]), i, table_dir)
    assert current() == table(sales.hourly_sales_with_grace(_all(spark, FILES)))
    live = {(r.window_start.timestamp(), r.product_id): r.live_quantity for r in sales_table.with_live_quantity(spark, table_dir).collect()}
    # Of files 2 and 3, which came after the load: 99 and 9 in the first hour, products 2 and 3 in the second.
    assert live == {(0, 1): 1, (0, 2): 1, (3600, 1): 0, (3600, 2): 1, (3600, 3): 1}


def test_cutover_splits_each_partition_at_its_first_late_record(spark):
    records = enriched_records(spark, [(0, 0, 1000, []), (0, 1, 9000, []), (0, 2, 2000, []), (1, 0, 3000, [])])
    kept = before_cutover(records, cutover_offsets(records, at(9000))).select("partition", "offset").collect()
    assert sorted(map(tuple, kept)) == [(0, 0), (1, 0)]


def test_orders_per_product_over_two_batches(spark):
    catalog = catalog_df(spark, [(1, "Pen", 2, 1), (1, "Pen again", 3, 2), (2, None, None, 3), (3, "Ink", 1, 4)])
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    order = lambda offset, ids: record(0, offset, 1000, '{"orderId": "a", "productIds": %s}' % ids, topic="orders")
    first = [order(0, "[1, 1, 2]"), order(0, "[1, 1, 2]"), order(1, "[1, 99]"), order(2, "[]")]
    again = [order(0, "[1, 1, 2]"), order(3, "[1]"), order(4, "[1, null]"), record(0, 5, 1000, "{bad", topic="orders")]
    for i, rows in enumerate((first, again)):
        topic_df(spark, rows).coalesce(1).write.parquet(f"{run}/src/part-{i}")
        stream = stream_topic(spark, f"{run}/src/*")
        q = product_orders.start_product_orders(stream, catalog, f"{run}/table", f"{run}/ckpt", available_now=True)
        hourly.run_to_end(q)
    got = product_orders.read_product_orders(catalog, f"{run}/table").collect()
    assert sorted(map(tuple, got)) == [(1, "Pen", 2, 3), (2, None, 1, 1), (3, "Ink", 0, 0)]


def test_offsets_may_arrive_out_of_order_and_copies_in_later_batches_do_not_count(spark):
    files = [
        [(0, 0, 1000, [product(1, 1)]), (0, 2, 1000, [product(1, 1)])],
        [(0, 1, 1000, [product(1, 1)]), (0, 3, 1000, [product(1, 1)])],
        [(0, 0, 1000, [product(1, 1)]), (0, 2, 1000, [product(1, 1)])],
    ]
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_files(spark, f"{run}/src", files)
    for _ in range(2):  # the second start finds nothing new
        stream = stream_topic(spark, f"{run}/src/*", max_files_per_trigger=1)
        hourly.run_to_end(hourly.start_materialize_hourly_sales(stream, f"{run}/table", f"{run}/ckpt", available_now=True))
        assert table(sales_table.read_hourly_sales(spark, f"{run}/table")) == [(0, 1, Decimal("1.00"), Decimal("4.00"), 4)]


def test_lateness_does_not_depend_on_the_order_in_which_offsets_arrive(spark):
    hour = 3_600_000
    files = [
        [(0, 4, 5 * hour, [product(1, 4)]), (1, 0, 1000, [product(2, 1)])],
        # On time, though offset 4 came before them.
        [(0, 0, 1000, [product(1, 1)]), (0, 1, 2000, [product(1, 2)]), (0, 3, 3000, [product(1, 9)])],
        # Makes offset 3 late, which counted until now.
        [(0, 2, 3 * hour, [product(1, 3)]), (0, 5, 4000, [product(1, 5)])],
        [(0, 6, 5 * hour + 1, [product(1, 6)]), (1, 1, 9 * hour, [product(2, 2)])],
    ]
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, recs in enumerate(files):
        hourly.enriched_batch(enriched_records(spark, recs), i, f"{run}/table")
        assert table(sales_table.read_hourly_sales(spark, f"{run}/table")) == table(sales.hourly_sales_with_grace(_all(spark, files[: i + 1])))
    run_hourly_sales_backfill(_all(spark, files[:1]), f"{run}/loaded")
    for i, recs in enumerate(files[1:]):
        hourly.enriched_batch(enriched_records(spark, recs), i, f"{run}/loaded")
    assert table(sales_table.read_hourly_sales(spark, f"{run}/loaded")) == table(sales.hourly_sales_with_grace(_all(spark, files)))


def test_watermark_job_keeps_old_items_of_open_hours(spark):
    minute = 60_000
    files = [
        [(0, 0, 10 * minute, [product(1, 1)])],
        [(0, 1, 52 * minute, [product(1, 1)])],
        [(0, 2, 20 * minute, [product(1, 1)]), (0, 2, 20 * minute, [product(1, 1)])],
        [(0, 3, 70 * minute, [product(2, 1)])],
        [(0, 4, 71 * minute, [product(2, 1)])],  # a new watermark acts one micro-batch later
        [(0, 5, 30 * minute, [product(1, 1)])],  # after the grace
    ]
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_files(spark, f"{run}/src", files)
    stream = stream_topic(spark, f"{run}/src/*", max_files_per_trigger=1)
    hourly.run_to_end(start_watermark_sales(stream, f"{run}/table", f"{run}/ckpt", available_now=True))
    assert {(r[0], r[1]): r[4] for r in table(read_watermark_sales(spark, f"{run}/table"))} == {(0, 1): 3, (60 * minute, 2): 2}


def test_enrichment_and_sales_from_orders_account_for_every_record(spark):
    from salesledger.sources.sinks import read_batches
    from salesledger.streaming.flows import order_enrichment_batch

    catalog = catalog_df(spark, [(1, "Mug", 8.0, 1), (2, "No price", None, 2)])
    order = lambda offset, ids: record(0, offset, 1000, f'{{"orderId":"o{offset}","productIds":{ids}}}', topic="orders")
    batches = [[order(0, [1]), order(2, [2, 1])], [order(0, [1]), order(1, [1, 1]), order(3, [9, 2])]]
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(batches):
        df = topic_df(spark, rows)
        df.coalesce(1).write.parquet(f"{run}/src/part-{i}")
        hourly.orders_batch(df, i, catalog, f"{run}/sales")
        order_enrichment_batch(df, i, catalog, f"{run}/enriched")
        stream = stream_topic(spark, f"{run}/src/*")
        hourly.run_to_end(hourly.start_enrichment_time_sales(stream, catalog, f"{run}/timed", f"{run}/ckpt", available_now=True))
    reasons = {(r.offset, r.reject_reason) for r in read_batches(spark, f"{run}/sales/quarantine", "offset").collect()}
    assert reasons == {(2, "unpriced_product"), (3, "unknown_product")}
    refused = read_batches(spark, f"{run}/enriched/quarantine", "offset").collect()
    assert [(r.offset, r.reject_reason, r.product_id, r.order_id) for r in refused] == [(3, "unknown_product", 9, "o3")]
    for name in ("sales", "timed"):
        rows = table(sales_table.read_hourly_sales(spark, f"{run}/{name}"))
        # Enrichment may cross the hour between the two runs.
        assert {r[1] for r in rows} == {1} and sum(r[3] for r in rows) == 24 and sum(r[4] for r in rows) == 3
    published = read_batches(spark, f"{run}/enriched/enriched_topic", "offset").select("offset").collect()
    assert sorted(r.offset for r in published) == [0, 1, 2]


def test_record_time_travels_in_a_header(spark):
    from salesledger.sources.sinks import time_header
    from salesledger.sources.tables import with_own_time

    rows = topic_df(spark, [record(0, 0, 1234, "{}"), record(0, 1, 5678, "{}")])
    sent = rows.select("offset", F.lit(at(9999)).alias("timestamp"), F.when(F.col("offset") == 0, time_header(F.col("timestamp"))).alias("headers"))
    assert sorted(with_own_time(sent).select("offset", F.unix_millis("timestamp")).collect()) == [(0, 1234), (1, 9999)]


def test_reports_keep_what_they_publish(spark, tmp_path):
    """Jobs that publish or quarantine leave their rows in the shared folder and return them from there."""
    order = '{"orderId": "a", "productIds": [1, 9]}'
    topic_df(spark, [record(0, 0, 0, order, topic="orders")]).write.parquet(f"{tmp_path}/order_topic.parquet")
    catalog_df(spark, [(1, "x", 2, 1)]).write.parquet(f"{tmp_path}/product_catalog.parquet")
    withheld = from_tables.reject_unknown_products(spark, str(tmp_path))
    assert [(r["order_id"], r["product_id"]) for r in withheld.collect()] == [("a", 9)]
    assert withheld.inputFiles() and all("/reject_unknown_products/run-" in f for f in withheld.inputFiles())
