"""The sales table under the grace rule equals a record-by-record replay written in plain Python.

The stream is random but seeded: three partitions, late records, empty lists, repeated products,
copies of records and resends at new offsets.  All of it is made up for the test.
"""

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from salesledger.config import LedgerConfig
from salesledger.operators import sales

from rows import enriched_value, record, topic_df

HOUR = 3_600_000
GRACE = 300_000


def _stream(seed: int):
    rnd = random.Random(seed)
    rows, logical = [], []
    for part in range(3):
        clock = 0
        for off in range(120):
            clock += rnd.randint(0, 400_000)
            ts = clock - (rnd.randint(0, 5_400_000) if rnd.random() < 0.15 else 0)
            products = [
                {"id": rnd.randint(1, 6), "name": "p", "price": round(rnd.randint(0, 9999) / 100, 2)}
                for _ in range(rnd.choice([0, 1, 1, 2, 3, 5]))
            ]
            rec = record(part, off, ts, enriched_value(f"o{part}-{off}", products))
            rows.append(rec)
            logical.append((part, off, ts, products))
            if rnd.random() < 0.05:
                rows.append(rec)
    rnd.shuffle(rows)
    return rows, logical


def _replay(logical):
    by_part = defaultdict(list)
    for part, off, ts, products in logical:
        by_part[part].append((off, ts, products))
    groups = {}
    for part, recs in by_part.items():
        clock = None
        for off, ts, products in sorted(recs, key=lambda r: r[0]):
            for pos, p in enumerate(products):
                clock = ts if clock is None else max(clock, ts)
                start = ts - ts % HOUR
                if start + HOUR + GRACE > clock:
                    key = (start, p["id"])
                    q, total, latest = groups.get(key, (0, Decimal(0), None))
                    price = Decimal(str(p["price"])).quantize(Decimal("0.01"))
                    order = (part, off, pos)
                    if latest is None or order > latest[0]:
                        latest = (order, price)
                    groups[key] = (q + 1, total + price, latest)
    return sorted((k[0], k[1], v[2][1], v[1], v[0]) for k, v in groups.items())


def test_grace_rule_matches_a_plain_replay(spark):
    rows, logical = _stream(7)
    got = sales.hourly_sales_with_grace(topic_df(spark, rows), LedgerConfig(offset_slice=16)).select(
        F.unix_millis("window_start"), "product_id", "latest_price", "total_price_paid", "quantity"
    ).collect()
    assert sorted(tuple(r) for r in got) == _replay(logical)


def test_streamed_table_matches_a_plain_replay(spark):
    import tempfile

    from salesledger.sources.tables import stream_topic
    from salesledger.streaming import hourly, sales_table

    rows, logical = _stream(11)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Four micro-batches, each holding the next range of offsets of every partition (as a topic delivers).
    for k in range(4):
        part_rows = [r for r in rows if 30 * k <= r[4] < 30 * (k + 1)]
        topic_df(spark, part_rows).coalesce(1).write.parquet(f"{run}/src/part-{k:03d}")
    stream = stream_topic(spark, f"{run}/src/*", max_files_per_trigger=1)
    q = hourly.start_materialize_hourly_sales(
        stream, f"{run}/table", f"{run}/ckpt", LedgerConfig(offset_slice=8), available_now=True
    )
    hourly.run_to_end(q)
    got = sales_table.read_hourly_sales(spark, f"{run}/table").select(
        F.unix_millis("window_start"), "product_id", "latest_price", "total_price_paid", "quantity"
    ).collect()
    assert sorted(tuple(r) for r in got) == _replay(logical)
