"""Near-duplicate documents by SimHash fingerprints, joined on deletion variants of their segments.

Fingerprints that differ in at most ``bits`` bits, cut into ``bits // 2 + 1``
segments, have a segment that differs in at most one bit.  Each segment is
indexed once per bit with that bit left out, so such fingerprints meet on an
equal key, and the whole distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.components import components
from salesledger.llm.texts import small_batches, staged, utf8


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words.

    ``bytes.lower`` and ``bytes.split`` fold and split ASCII only, as intended.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    spans = zip(starts[: len(words) - n + 1].tolist(), (ends[n - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint of the whole text, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fp"])

    small_batches(docs)
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, "doc_id long, fp long")


def _mask(bits: range, *without: int) -> int:
    """The bits of a range as a signed 64-bit mask, but for some."""
    value = sum(1 << b for b in bits if b not in without)
    return value - (1 << 64) if value >> 63 else value


def _ranges(bits: range, parts: int) -> list[range]:
    cuts = [bits.start + len(bits) * i // parts for i in range(parts + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]


def _variants(fp: str, bits: range, rest: list[range]) -> Column:
    """One struct per bit of ``bits``: the fingerprint's part in ``rest`` and ``bits`` without that bit."""
    others = sum(_mask(r) for r in rest)
    return F.array(
        *[F.struct(F.lit(b).alias("bit"), F.col(fp).bitwiseAND(F.lit(_mask(bits, b) + others)).alias("key")) for b in bits]
    )


def links(prints: DataFrame, bits: int = 3, crowded: int = 1000) -> DataFrame:
    """Pairs ``id_a`` < ``id_b`` of distinct fingerprints (``fp``, with their ``id``) at most ``bits`` bits apart.

    Where more than ``crowded`` fingerprints agree in nearly a whole segment,
    comparing them all would grow with the square of their number.  Those are
    also keyed by variants of their remaining bits, which must meet the same
    condition, so that no link is lost.
    """
    segments = _ranges(range(64), bits // 2 + 1)
    # Eight neighbouring bits left out at once: their group holds every variant that leaves out one of them.
    groups = [(s, g) for s in segments for g in _ranges(s, -(-len(s) // 8))]
    coarse = prints.select(
        "id", "fp",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_mask(s, *g))) for s, g in groups])).alias("grp", "part"),
    )
    busy = coarse.groupBy("grp", "part").count().where(F.col("count") > crowded).select("grp", "part", F.lit(True).alias("busy"))
    keyed = staged(coarse.join(busy, ["grp", "part"], "left").select("id", "fp", "grp", "busy"), "simhash")
    none = F.array(F.struct(F.lit(-1).alias("bit"), F.lit(0).cast("long").alias("key")))
    fine, second = F.lit(None), none
    for i, (s, g) in enumerate(groups):
        rest_of_segment = [range(s.start, g.start), range(g.stop, s.stop)]
        fine = F.when(F.col("grp") == i, _variants("fp", g, rest_of_segment)).otherwise(fine)
        halves = [h for other in segments if other != s for h in _ranges(other, 2)]
        if halves:
            second = F.when(F.col("grp") == i, F.concat(*[_variants("fp", h, []) for h in halves])).otherwise(second)
    entries = (
        keyed.select("id", "fp", "busy", "grp", F.explode(fine).alias("v"))
        .select("id", "fp", "v", F.explode(F.when(F.col("busy"), second).otherwise(none)).alias("w"))
        .select("id", "fp", F.col("v.bit").alias("bit"), F.col("v.key").alias("key"), F.col("w.bit").alias("bit2"), F.col("w.key").alias("key2"))
    )
    a, b = entries.alias("a"), entries.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("bit", "key", "bit2", "key2")]
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= bits
    # Spark judges a side by the file it comes from, which holds a small part of these rows, and would broadcast it.
    pairs = a.join(b.hint("merge"), [*same, F.col("a.id") < F.col("b.id"), near])
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints link at ``bits`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest ``doc_id`` it reaches over
    any chain of links, itself included.  Documents with equal fingerprints are
    joined once, as one, so a large group of copies costs no more than one text.

    Null and blank texts have fingerprint zero and link like any other.  Rows
    with a null id get the component of their fingerprint.  Other columns are
    ignored; an empty table gives no rows.
    """
    found = staged(fingerprints(docs, shingle), "simhash")
    prints = staged(found.groupBy("fp").agg(F.min("doc_id").alias("id")), "simhash")
    roots = components(links(prints, bits), "id_a", "id_b")
    labels = prints.join(roots, F.col("id") == F.col("node"), "left")
    labels = staged(labels.select(F.col("fp").alias("print"), F.coalesce("root", "id").alias("component_id")), "simhash")
    # Both tables grow with the documents, and small files can hold more rows than one process should build a join table of.
    return found.join(labels.hint("merge"), F.col("fp") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
