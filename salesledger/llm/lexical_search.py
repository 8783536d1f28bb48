"""Ranked search by words: a compressed index in shards, searched by Block-Max MaxScore.

A shard holds the postings of some documents: for every word, the documents
that have it and what each gains from it (its impact), in blocks of 128 with the
greatest impact of each block beside it.  A search adds up impacts times the
words' weights.  Per query and shard, the words whose greatest possible gains
together stay below the score to beat are not essential: documents that have
none of the others can't get into the result.  Candidates come from the essential
words only; the others' blocks are unpacked only for candidates that the blocks'
greatest impacts still leave a chance.  The best of every shard are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.llm.texts import small_batches, staged, utf8

BLOCK = 128

#: The documents' ids are kept under this word, which no text has.
IDS = ""

#: Every byte that is no part of a word becomes a space; upper-case letters become lower-case ones.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX = "shard long, word string, documents long, top long, ends array<int>, tops array<int>, starts array<int>, packed binary, ids array<long>"


def split_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased."""
    return text.translate(_FOLD).split()


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents have words, and how many words they have in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(split_words(x)) for x in utf8(batch.column(0))]
            yield pa.RecordBatch.from_pydict({"documents": [sum(map(bool, sizes))], "words": [sum(sizes)]})

    small_batches(docs)
    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "documents long, words long")
    row = counted.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    return row.documents or 0, row.words or 0


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**28 as one to four bytes each, seven bits a byte, and where each one starts."""
    size = 1 + (values >= 1 << 7) + (values >= 1 << 14) + (values >= 1 << 21)
    starts = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(starts[-1], np.uint8)
    for k in range(4):
        there = size > k
        more = (size[there] > k + 1).astype(np.uint8) << 7
        out[starts[:-1][there] + k] = (values[there] >> 7 * k & 127) | more
    return out, starts


def unpack(packed: np.ndarray) -> np.ndarray:
    last = packed < 128
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    place = np.arange(len(packed)) - np.repeat(starts, np.diff(np.append(starts, len(packed))))
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, starts)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _shard(number: int, ids: list, sizes: list[int], codes: list[np.ndarray], vocabulary: list[bytes], corpus: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard.  Its documents are numbered in the order of their ids, null ids last."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    # One number per word of the texts, so that sorting brings equal words of a document together.
    keys, times = np.unique(np.concatenate(codes).astype(np.int64) * len(ids) + np.repeat(rank, sizes), return_counts=True)
    word, doc = np.divmod(keys, len(ids))
    length = np.empty(len(ids), np.int64)
    length[rank] = sizes
    documents, words = corpus
    norm = 10 + 90 * length * documents // words
    impact = 1_000_000_000 * times // (1000 * times + 8 * norm[doc])
    first = np.flatnonzero(np.diff(word, prepend=-1))
    count = np.diff(np.append(first, len(word)))
    per_word = -(-count // BLOCK)
    blocks = np.concatenate([[0], np.cumsum(per_word)])
    within = np.arange(blocks[-1]) - np.repeat(blocks[:-1], per_word)
    begin = np.repeat(first, per_word) + within * BLOCK
    end = np.append(begin[1:], len(word))
    # A block starts with a whole number; the others are steps from the one before.
    step = np.diff(doc, prepend=0)
    step[begin] = doc[begin]
    packed, at = pack(np.stack([step, impact], axis=1).ravel())
    edges = at[2 * np.append(first, len(word))]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(first), number)), pa.array([vocabulary[w].decode("utf-8", "replace") for w in word[first]], pa.string()),
            pa.array(count), pa.array(np.maximum.reduceat(impact, first)), _lists(blocks, doc[end - 1]),
            _lists(blocks, np.maximum.reduceat(impact, begin)), _lists(blocks, at[2 * begin] - np.repeat(edges[:-1], per_word)),
            pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(packed)]),
            pa.nulls(len(first), pa.list_(pa.int64())),
        ],
        [c.split()[0] for c in INDEX.split(", ")],
    )
    row = {c.split()[0]: [None] for c in INDEX.split(", ")} | {"shard": [number], "word": [IDS], "ids": [[ids[i] for i in order]]}
    yield pa.RecordBatch.from_pydict(row, schema=_schema())


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in INDEX.split(", "))])


def build_index(docs: DataFrame, shard_words: int = 1 << 22) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``) as a written table, one row per word and shard.

    A shard is closed at ``shard_words`` words, which bounds what a task holds.  Impacts depend
    on the number of documents and words, so an index belongs to the documents that
    it was built from.
    """
    corpus = corpus_size(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def fresh() -> tuple:
            known: defaultdict[bytes, int] = defaultdict()
            known.default_factory = known.__len__
            return [], [], [], known

        ids, sizes, codes, known = fresh()
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = split_words(text)
                if not words:
                    continue
                ids.append(doc)
                sizes.append(len(words))
                codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= shard_words:
                    yield from _shard(number, ids, sizes, codes, list(known), corpus)
                    ids, sizes, codes, known = fresh()
                    number, held = number + 1, 0
        if ids:
            yield from _shard(number, ids, sizes, codes, list(known), corpus)

    small_batches(docs)
    return staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, INDEX), "lexical_index")


class Postings:
    """The postings of one word in one shard, unpacked block by block as they are needed."""

    def __init__(self, weight: int, row: dict):
        self.bound = weight * row["top"]
        self.weight = weight
        self.ends, self.tops = np.array(row["ends"]), np.array(row["tops"], np.int64)
        self.starts = np.append(row["starts"], len(row["packed"]))
        self.packed = np.frombuffer(row["packed"], np.uint8)
        self.docs = np.empty(row["documents"], np.int64)
        self.gains = np.empty(row["documents"], np.int64)
        self.open = np.zeros(len(self.ends), bool)

    def _unpack(self, first: int, last: int) -> slice:
        """Unpack the blocks from ``first`` up to ``last``, but for those that are already."""
        for b in np.flatnonzero(~self.open[first:last]) + first:
            both = unpack(self.packed[self.starts[b] : self.starts[b + 1]])
            self.docs[b * BLOCK : (b + 1) * BLOCK] = np.cumsum(both[::2])
            self.gains[b * BLOCK : (b + 1) * BLOCK] = both[1::2] * self.weight
            self.open[b] = True
        return slice(first * BLOCK, last * BLOCK)

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``low`` up to ``high`` that have the word, and their gains."""
        first, last = np.searchsorted(self.ends, [low, high])
        part = self._unpack(first, min(last + 1, len(self.ends)))
        docs = self.docs[part]
        a, b = np.searchsorted(docs, [low, high])
        return docs[a:b], self.gains[part][a:b]

    def most(self, docs: np.ndarray) -> np.ndarray:
        """The most that each of ``docs`` can gain, by the tops of the blocks that it would be in."""
        block = np.searchsorted(self.ends, docs)
        return np.append(self.tops, 0)[block] * self.weight

    def gain(self, docs: np.ndarray) -> np.ndarray:
        """What each of ``docs`` gains."""
        block = np.searchsorted(self.ends, docs)
        found = np.zeros(len(docs), np.int64)
        for b in np.unique(block[block < len(self.ends)]):
            part = self._unpack(b, b + 1)
            mine = np.flatnonzero(block == b)
            at = np.searchsorted(self.docs[part], docs[mine])
            found[mine] = np.where(self.docs[part][at] == docs[mine], self.gains[part][at], 0)
        return found


def best_of_shard(lists: list[Postings], size: int, k: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0 in a shard of ``size``, and these scores.

    Of equal scores the lower document number wins.  Documents are scored ``span``
    at a time; the score to beat rises in between.
    """
    lists = sorted(lists, key=lambda p: p.bound)
    below = np.cumsum([0, *[p.bound for p in lists]])  # the most that the words before each one can add
    docs, scores, beat = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for low in range(0, size, span):
        high = min(low + span, size)
        essential = int(np.searchsorted(below[1:], beat))
        total = np.zeros(high - low, np.int64)
        for p in lists[essential:]:
            found, gains = p.between(low, high)
            total[found - low] += gains
        open_docs = np.flatnonzero((total > 0) & (total + below[essential] >= beat)) + low
        score = total[open_docs - low]
        for i in reversed(range(essential)):
            if not len(open_docs):
                break
            chance = score + lists[i].most(open_docs) + below[i] >= beat
            open_docs, score = open_docs[chance], score[chance]
            score = score + lists[i].gain(open_docs)
        docs, scores = np.append(docs, open_docs), np.append(scores, score)
        best = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[best], scores[best]
        if len(docs) == k:
            beat = max(1, int(scores[-1]))
    good = scores > 0
    return docs[good], scores[good]


def search(index: DataFrame, queries: DataFrame, k: int = 10, block_size: int = 256, span: int = 1 << 12) -> DataFrame:
    """The ``k`` best documents of an index for each query (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A word's weight is ``floor(1000 ln((2N+2) / (2n+1)))`` where n of N documents
    have it.  With ``t`` occurrences in a document of ``s`` words, L words being in
    all, it adds ``weight * (10**9 t div (1000 t + 8 m))``, m = 10 + (90 s N div L).
    Each word of a query counts once.  Documents are listed by falling score, then by
    rising ``doc_id`` (null last), and only with a score above 0.

    Null and empty texts, of queries or documents, find nothing and are not found.
    Queries that share an ``item_id``, null included, are one query with the words of
    all.  Repeated documents are listed each.  Queries are dealt with in blocks of
    ``block_size``, so their number is not limited.
    """

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, w.decode("utf-8", "replace")) for i, x in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True) for w in {*split_words(x)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["item", "word"])

    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(words_of, "item long, word string").distinct()
    block = F.pmod(F.xxhash64("item"), F.ceil(F.lit(queries.count() / block_size)))
    asked = staged(asked.groupBy(block.alias("block"), "word").agg(F.collect_list(F.struct("item")).alias("items")), "lexical_queries")
    ids = asked.select("block").distinct().select("block", F.lit(IDS).alias("word"), F.array().cast(asked.schema["items"].dataType).alias("items"))
    sizes = index.where(F.col("word") == IDS).agg(F.sum(F.size("ids")).alias("n"))
    having = index.where(F.col("word") != IDS).join(asked.select("word").distinct(), "word").groupBy("word").agg(F.sum("documents").alias("having"))
    weight = F.floor(1000 * F.log((2 * F.lit(sizes.first().n or 0) + 2) / (2 * F.col("having") + 1))).cast("long")
    weights = staged(having.select("word", weight.alias("weight")), "lexical_weights")
    wanted = staged(asked.join(weights, "word").unionByName(ids, allowMissingColumns=True), "lexical_queries")

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        doc_ids = next(r["ids"] for r in rows if r["word"] == IDS)
        lists: defaultdict[int | None, list[Postings]] = defaultdict(list)
        for row in rows:
            if row["word"] != IDS and row["weight"]:
                postings = Postings(row["weight"], row)
                for item in row["items"]:
                    lists[item["item"]].append(postings)
        found = [(item, doc_ids[d], int(s)) for item, own in lists.items() for d, s in zip(*best_of_shard(own, len(doc_ids), k, span), strict=True)]
        return pa.Table.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    hits = index.join(wanted, "word").groupBy("shard", "block").applyInArrow(run, "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
