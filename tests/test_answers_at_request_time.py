"""Answers from the sales table as it stood, against a plain replay of each request.

Orders, prices and requests are made up for the tests.
"""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from salesledger.operators import lookup
from salesledger.operators.items import graced_items
from salesledger.sources.tables import REQUEST_SCHEMA

from rows import at, enriched_records, ms, product

HOUR = 3_600_000


def _replayed(items, request):
    """Build the table from what was known, then look the answer up."""
    request_id, wanted, first, last, asked_at = request
    if wanted is None or (first is None) != (last is None):
        return []
    windows = {}
    for i in items:
        if i["on_time"] and i["product_id"] == wanted and i["stream_time"] <= asked_at:
            windows.setdefault(i["timestamp"] // HOUR * HOUR, []).append(i)
    if first is None:
        chosen = [max(windows)] if windows else []
    else:
        chosen = [w for w in windows if first <= w <= last]
    last_price = lambda sold: max(sold, key=lambda i: (i["partition"], i["offset"], i["pos"]))["price"]
    return [
        (request_id, wanted, w, w + HOUR, last_price(windows[w]), sum(i["price"] for i in windows[w]), len(windows[w]))
        for w in chosen
    ]


def test_answers_equal_a_replay_of_each_request(spark):
    rng = random.Random(5)
    orders = []
    for partition in (0, 1):
        for offset in range(150):
            time = max(0, offset * 100_000 + rng.choice([0, 0, -200_000, -4_000_000]) + rng.randrange(50_000))
            orders.append((partition, offset, time, [product(rng.choice([1, 1, 1, 2, 3]), rng.randrange(1, 99)) for _ in range(2)]))
    judged = graced_items(enriched_records(spark, orders))
    items = [
        r.asDict() | {"timestamp": ms(r["timestamp"]), "stream_time": ms(r["stream_time"])} for r in judged.collect()
    ]
    assert {i["on_time"] for i in items} == {True, False}

    requests = []
    for n in range(400):
        first, last = rng.choice([(None, None), (0, 9 * HOUR), (HOUR, 3 * HOUR), (3 * HOUR, HOUR), (HOUR, None), (None, HOUR)])
        when = rng.choice([rng.randrange(5 * HOUR), HOUR, HOUR + 300_000, HOUR + 299_999, 9 * HOUR, rng.choice(items)["stream_time"]])
        requests.append((n, rng.choice([1, 2, 3, 4, None]), first, last, when))
    rows = [(n, p, *[None if t is None else at(t) for t in times]) for n, p, *times in requests]
    found = lookup.sales_answers_at_request_time(lookup.sales_steps(judged), spark.createDataFrame(rows, REQUEST_SCHEMA))
    columns = [F.unix_millis(c).alias(c) if c.startswith("window") else F.col(c) for c in ("request_id", "product_id", "window_start", "window_end", "latest_price", "total_price_paid", "quantity")]
    expected = sorted(row for r in requests for row in _replayed(items, r))
    assert sorted(map(tuple, found.select(*columns).collect())) == expected
    assert len(expected) > 100 and isinstance(expected[0][5], Decimal)
