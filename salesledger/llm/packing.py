"""Packs tokenized documents into fixed-length training sequences by hierarchical best fit.

Every task tokenizes its share of the documents and packs the pieces by best
fit.  Sequences that are nearly full are final.  The others become items of
the next round: they are dealt to fewer tasks, each of which packs them by
best fit again, until one task has packed the rest or a round saves no
sequence.  A task only ever holds a bounded number of piece records; token ids
are counted and summed up, not kept.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.texts import small_batches, staged, utf8

#: How byte-level BPE vocabularies of this family split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, filled long"


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(path: str) -> Callable[[str], list[int]]:
    """The function from a text to its token ids under the tokenizer file at ``path``.

    Plain byte-level BPE files run on tiktoken, which gives the same ids
    several times faster.  Texts that hold an added token's string, and other
    kinds of tokenizer files, run on the tokenizers library itself.
    """
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(path)

    def plain(text: str) -> list[int]:
        return own.encode(text, add_special_tokens=False).ids

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (
        model.get("type") != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
        or split.get("add_prefix_space") or not split.get("use_regex", True)
    ):
        return plain
    import tiktoken

    letters = _byte_letters()
    added = [t["content"] for t in spec.get("added_tokens", [])]
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: plain(text) if any(a in text for a in added) else fast.encode_ordinary(text)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the place in it of each size, and how full each bin is.

    Bins are looked up by the room they have left.  A bit mask of the rooms
    that exist finds the tightest fit without a search.
    """
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, filled = 0, []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(filled)
            filled.append(0)
        bins[i], places[i] = b, capacity - room
        filled[b] += size
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, places, np.array(filled, np.int64)


def _fresh_ids(level: int) -> int:
    """The first sequence number of this task in this round; rounds and tasks never share numbers."""
    return (level << 56) + (TaskContext.get().partitionId() << 32)


def _tokenize_and_pack(path: str, capacity: int, end_id: int, at_once: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first_id, held = encoder(path), _fresh_ids(0), []

        def packed() -> pa.RecordBatch:
            nonlocal first_id
            doc, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*held, strict=True))
            bins, places, filled = best_fit(length, capacity)
            columns = [doc, piece.astype(np.int32), start, length, crc, first_id + bins, places, filled[bins]]
            first_id += len(filled)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids = np.array([*encode(text.decode()), end_id], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                held += [
                    (doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            if len(held) >= at_once:
                yield packed()
        if held:
            yield packed()

    return run


def _merge(capacity: int, level: int):
    """Packs whole sequences as items: their pieces move together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        ids, at, item = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        bins, places, filled = best_fit(rows["filled"].to_numpy()[at], capacity)
        new = {
            "sequence_id": _fresh_ids(level) + bins[item],
            "offset": rows["offset"].to_numpy() + places[item],
            "filled": filled[bins[item]],
        }
        for name, values in new.items():
            rows = rows.set_column(rows.column_names.index(name), name, pa.array(values))
        yield from rows.to_batches()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    full: float = 0.98,
    at_once: int = 100_000,
) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into as few sequences of ``capacity`` tokens as best fit finds.

    A document is its token ids followed by ``end_id``.  Only documents longer
    than a sequence are cut, into full sequences; the first piece takes the
    remainder.  One row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (its document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` and ``filled``
    (tokens in its sequence).

    ``full`` is the share of a sequence from which it counts as nearly full.
    ``at_once`` bounds the pieces that a task packs together.

    A null text is empty and gives one piece that holds ``end_id`` alone; a
    null id stays null; repeated rows are packed like any others; an empty
    table gives no rows.  Other columns are ignored.
    """
    small_batches(docs)
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rest = staged(narrow.mapInArrow(_tokenize_and_pack(tokenizer, capacity, end_id, at_once), PIECES), "packing")
    done: list[DataFrame] = []
    for level in range(1, 64):
        nearly_full = F.col("filled") >= int(full * capacity)
        done.append(rest.where(nearly_full))
        rest = rest.where(~nearly_full)
        pieces, before = rest.select(F.count("*"), F.count_distinct("sequence_id")).first()
        tasks = -(-pieces // at_once)
        if not pieces:
            break
        rest = staged(rest.repartition(tasks, "sequence_id").mapInArrow(_merge(capacity, level), PIECES), "packing")
        if tasks == 1 or rest.agg(F.count_distinct("sequence_id")).first()[0] == before:
            done.append(rest)
            break
    return reduce(DataFrame.unionByName, done)
