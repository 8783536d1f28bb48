"""Sales totals, best sellers, and questions about periods, on records made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from salesledger.functions.time import blocks_between, blocks_of
from salesledger.operators import summaries, totals

from rows import at, enriched_value, product, record, requests_df, topic_df

HOUR, DAY = 3_600_000, 86_400_000


def test_blocks_hold_exactly_the_windows_of_a_range(spark):
    rng = random.Random(4)
    starts = [h * HOUR for h in range(-30, 130)]
    edges = [0, -1, 1, HOUR, DAY, DAY - 1, DAY + 1, 3 * DAY, 4 * DAY - HOUR, -DAY]
    ranges = [(a, b) for a in edges for b in edges] + [(rng.randrange(-DAY, 5 * DAY), rng.randrange(-DAY, 5 * DAY)) for _ in range(60)]
    windows = spark.createDataFrame([(at(s), s) for s in starts], "window_start timestamp, s long")
    asked = spark.createDataFrame([(i, at(a), at(b)) for i, (a, b) in enumerate(ranges)], "i int, a timestamp, b timestamp")
    keyed = windows.select("s", F.explode(blocks_of(F.col("window_start"))).alias("block"))
    blocks = asked.select("i", F.explode(blocks_between(F.col("a"), F.col("b"))).alias("block"))
    found = defaultdict(list)
    for i, s in blocks.join(keyed, "block").select("i", "s").collect():
        found[i].append(s)
    assert {i: sorted(s) for i, s in found.items()} == {
        i: held for i, (a, b) in enumerate(ranges) if (held := [s for s in starts if a <= s <= b])
    }
    # A long range takes few keys.
    assert asked.select(F.max(F.size(blocks_between(F.lit(at(1)), F.lit(at(400 * DAY)))))).first()[0] < 450


def _order(partition, offset, ms, products, key):
    return record(partition, offset, ms, enriched_value(f"o{offset}", [product(*p) for p in products]), key=key)


def test_totals_agree_on_every_level(spark):
    rows = [
        _order(0, 0, 1000, [(1, 2), (2, 5), (1, 2)], "ann"), _order(0, 1, DAY - 1, [(2, 5)], None), _order(1, 0, DAY, [(1, 3)], "ann"),
        _order(1, 1, DAY, [], "bob"), _order(1, 2, DAY, [(9, None)], "bob"),
    ]
    rows += [rows[0]] * 3  # copies
    found = {tuple(r)[:4]: tuple(r)[4:] for r in totals.sales_totals_by_level(topic_df(spark, rows)).collect()}
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert found == {
        ("product", 1, None, None): (2, 3, Decimal(7)), ("product", 2, None, None): (2, 2, Decimal(10)),
        ("customer", None, "ann", None): (2, 4, Decimal(12)), ("customer", None, None, None): (1, 1, Decimal(5)),
        ("day", None, None, first): (2, 4, Decimal(14)), ("day", None, None, second): (1, 1, Decimal(3)),
        ("total", None, None, None): (3, 5, Decimal(17)),
    }
    assert totals.sales_totals_by_level(topic_df(spark, rows[3:5])).count() == 0


def test_best_sellers_share_places(spark):
    sold = {1: 5, 2: 4, 3: 4, 4: 2, 5: 2, 6: 1}
    rows = [_order(i % 2, i, 1000 + i, [(p, 1)] * n, "ann") for i, (p, n) in enumerate(sold.items())]
    rows.append(_order(0, 99, HOUR, [(6, 1)], "bob"))
    found = totals.hourly_best_sellers(topic_df(spark, rows), places=4).select(F.unix_millis("window_start"), "product_id", "rank", "units")
    assert sorted(found.collect()) == [(0, 1, 1, 5), (0, 2, 2, 4), (0, 3, 2, 4), (0, 4, 4, 2), (0, 5, 4, 2), (HOUR, 6, 1, 1)]


def test_buyers_and_prices_are_near_the_exact_ones(spark):
    rng = random.Random(6)
    sales = [(rng.randrange(4 * DAY), f"c{rng.randrange(900)}" if rng.random() < 0.95 else None, rng.choice([1, 1, 1, 2]), round(rng.expovariate(0.1), 2)) for _ in range(6000)]
    rows = [_order(0, i, ms, [(p, price)] * (1 + i % 2), key) for i, (ms, key, p, price) in enumerate(sales)]
    asked = [(i, rng.choice([1, 2]), rng.randrange(4 * DAY), rng.randrange(4 * DAY)) for i in range(60)] + [(90, None, 0, DAY), (91, 1, None, DAY), (92, 3, 0, DAY)]
    kept = summaries.sales_summaries(topic_df(spark, rows))
    found = {r.request_id: r for r in summaries.buyers_and_prices_by_period(kept, requests_df(spark, asked)).collect()}
    expected = 0
    for i, p, a, b in asked[:60]:
        held = [(key, price, 1 + n % 2) for n, (ms, key, q, price) in enumerate(sales) if q == p and a <= ms - ms % HOUR <= b]
        if not held:
            assert i not in found
            continue
        expected += 1
        prices = Counter()
        for _, price, n in held:
            prices[Decimal(str(price))] += n
        row, buyers = found[i], len({key for key, *_ in held} - {None})
        assert row.units == prices.total() and abs(row.buyers - buyers) <= max(1, 0.1 * buyers)
        for q, price in ((0.5, row.median_price), (0.9, row.p90_price)):
            lower = sum(n for x, n in prices.items() if x < price) / prices.total()
            assert price in prices and lower <= q + 0.03 and lower + prices[price] / prices.total() >= q - 0.03
    assert len(found) == expected
