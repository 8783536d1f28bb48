"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from salesledger.llm.lexical_search import build_index, pack, search, unpack

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def _every_score(docs, queries, k):
    texts = [(i, Counter(_terms(t))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    n, total = len(texts), sum(c.total() for _, c in texts)
    having = Counter(w for _, c in texts for w in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(_terms(text))
    found = []
    for item, words in asked.items():
        scores = []
        for i, c in texts:
            m = 10 + 90 * c.total() * n // total
            weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) for w in words if c[w]}
            scores.append((-sum(x * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, x in weight.items()), i is None, i or 0, i))
        found += [(item, r + 1, x[3], -x[0]) for r, x in enumerate(sorted(scores)[:k]) if x[0] < 0]
    return found


@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_every_document(spark, small):
    # With several shards and short spans, words stop being essential and blocks are left out.
    sizes = ({"shard_words": 30_000}, {"span": 64}) if small else ({}, {})
    rng = random.Random(7)
    vocabulary = ["the", "Über", "über", "x1", "É", "é", *[f"w{i}" for i in range(60)]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, rng.choice(" .,\t").join(rng.choices(vocabulary, weights, k=rng.randint(0, 60)))) for i in range(3500)]
    docs += [(None, "w5 w6"), (3000, None), (3001, "!?"), (3002, "The " * 20_000), (5, "w5 w6"), (5, "w5 w6")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(20)]
    queries += [(20, None), (21, "absent"), (None, "w5 w6 THE"), (22, "w7"), (22, "w8"), (23, "w5 w6")]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(2), **sizes[0])
    found = search(index, spark.createDataFrame(queries, "item_id long, text string"), block_size=7, **sizes[1])
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(_every_score(docs, queries, 10), key=order)


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(docs), queries).count() == 0
    full = build_index(spark.createDataFrame([(1, "a")], docs.schema))
    assert search(full, queries.limit(0)).count() == 0


def test_numbers_come_back():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2097151, 2097152, (1 << 28) - 1])
    assert unpack(pack(numbers)[0]).tolist() == numbers.tolist()
