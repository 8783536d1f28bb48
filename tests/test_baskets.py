"""Products bought together, on orders made up for the tests."""

import random
from collections import Counter
from itertools import permutations

from salesledger.operators.baskets import order_baskets, products_bought_together

from rows import enriched_value, product, record, topic_df


def _topic(spark, orders):
    rows = [record(i % 2, i, i, enriched_value(f"o{i}", [product(p, 1) for p in ids])) for i, ids in enumerate(orders)]
    return topic_df(spark, rows + rows[:3])  # the last three are copies


def test_companions_of_a_few_orders(spark):
    topic = _topic(spark, [[1, 2, 2], [2, 1, 3], [1], [4], [], [3, 1, 2, 3]])
    found = products_bought_together(order_baskets(topic), places=1).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1, 3, 0.75), (2, 1, 1, 3, 1.0), (3, 1, 1, 2, 1.0)]


def test_companions_equal_a_count_of_all_pairs(spark):
    rng = random.Random(11)
    orders = [[min(40, int(rng.expovariate(0.1))) for _ in range(rng.randint(0, 6))] for _ in range(300)] + [list(range(60))]
    held = Counter(p for ids in orders for p in set(ids))
    shared = Counter(pair for ids in orders for pair in permutations(set(ids), 2))
    expected = set()
    for p in held:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == p)[:10]
        expected |= {(p, b, rank, -n, -n / held[p]) for rank, (n, b) in enumerate(best, 1)}
    found = products_bought_together(order_baskets(_topic(spark, orders))).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert products_bought_together(order_baskets(_topic(spark, [[1], []]))).count() == 0
