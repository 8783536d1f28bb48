"""Nearest neighbours through one-bit codes of randomly rotated vectors.

A vector is centred, turned by a random rotation and kept as the signs of its
components, packed into bits, with two numbers: its distance from the centre,
and how well the signs point in its direction.  From these follow an estimate
of its inner product with any query and a bound on the estimate's error.  Only
vectors that may be among the nearest by that bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.llm.texts import staged

CODES = "vec_id long, vector array<double>, code binary, radius double, fit double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Null and zero vectors, and those with a null or non-finite component, are
    left out.  So are those whose length is not the most common one.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths[0] if lengths else 0))


def rotation(length: int, seed: int) -> np.ndarray:
    """A random rotation of the space."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def encode_vectors(vectors: DataFrame, centre: np.ndarray, seed: int = 17) -> DataFrame:
    """The index: every row of ``vectors`` with its packed signs (``code``), ``radius`` and ``fit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(len(centre), seed)
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _matrix(batch.column(1)) - centre
            radius = np.linalg.norm(apart, axis=1)
            unit = apart @ turn.T / np.where(radius > 0, radius, 1)[:, None]
            codes = np.packbits(unit > 0, axis=1)
            fit = np.abs(unit).sum(1) / np.sqrt(len(centre))  # inner product of the signs and the vector, both of length 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(radius), pa.array(fit)],
                [c.split()[0] for c in CODES.split(", ")],
            )

    return vectors.mapInArrow(run, CODES)


def _search(ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, seed: int, k: int, certainty: float):
    """Scans a task's part of the index for all given queries and yields the ``k`` nearest of that part for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        apart = queries - centre
        far = np.linalg.norm(apart, axis=1)
        turned = apart @ rotation(size, seed).T
        best_id = np.full((len(ids), k), np.iinfo(np.int64).max)
        best = np.full((len(ids), k), np.inf)
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                own, vectors = part.column(0).to_numpy(), _matrix(part.column(1))
                bits = np.unpackbits(np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(own), -1), axis=1)
                radius, fit = part.column(3).to_numpy(), np.maximum(part.column(4).to_numpy(), 1e-9)
                signs = (2.0 * bits[:, :size] - 1) / np.sqrt(size)
                error = certainty * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(size - 1, 1))
                for a in range(0, len(ids), 256):  # bounds the table of estimates
                    at = slice(a, a + 256)
                    inner = turned[at] @ signs.T / fit + far[at, None] * error
                    nearest = far[at, None] ** 2 + radius**2 - 2 * radius * inner
                    # A little slack keeps ties that differ by rounding alone.
                    maybe = (nearest <= best[at, -1:] ** 2 * (1 + 1e-9) + 1e-12) & (own != ids[at, None])
                    for q in np.nonzero(maybe.any(1))[0]:
                        rows = np.nonzero(maybe[q])[0]
                        exact = np.sqrt(((vectors[rows] - queries[a + q]) ** 2).sum(1))
                        far_all, id_all = np.r_[best[a + q], exact], np.r_[best_id[a + q], own[rows]]
                        first = np.lexsort((id_all, far_all))[:k]
                        best[a + q], best_id[a + q] = far_all[first], id_all[first]
        found = np.isfinite(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, found.sum(1))), pa.array(best_id[found]), pa.array(best[found])], ["query_id", "vec_id", "score"]
        )

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = 4.0, at_once: int = 20_000, seed: int = 17
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both ``vec_id``, ``embedding``), itself left out.

    One row per query and neighbour: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the Euclidean distance of the original vectors;
    ties go to the smaller id.  ``certainty`` is the width of the error bound:
    estimates err by more than that many standard deviations very rarely, and
    only then is a neighbour missed.

    Queries are taken in blocks of at most ``at_once``.  Each block is sent to
    all tasks, which scan their part of the index once, so memory does not grow
    with either table.  Vectors that cannot be compared take no part (see
    ``usable_vectors``), as candidates or queries.  Repeated rows count as rows.
    """
    usable = usable_vectors(vectors)
    sums = usable.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.avg("x")).orderBy("i").collect()
    centre = np.array([mean for _, mean in sums])
    index = staged(encode_vectors(usable, centre, seed), "neighbours")
    asked = staged(usable_vectors(queries).where(F.size("vector") == len(centre)), "neighbours")
    found, last = [], None
    while True:
        rest = asked if last is None else asked.where(F.col("vec_id") > last)
        block = rest.dropDuplicates(["vec_id"]).orderBy("vec_id").limit(at_once).toArrow()
        if not block.num_rows:
            break
        ids, wanted = block["vec_id"].to_numpy(), _matrix(block["vector"].combine_chunks())
        last = int(ids[-1])
        search = _search(ids, wanted, centre, seed, k, certainty)
        found.append(staged(index.mapInArrow(search, "query_id long, vec_id long, score double"), "neighbours"))
    if not found:
        found = [index.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
