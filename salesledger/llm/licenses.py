"""Finds licences in documents through a positional index of the rarest words of known notices.

Each known phrase and notice is entered under its rarest words, with their
places in it.  Rare is judged by the documents at hand: one pass counts how many
hold each licence word.  A second pass looks up the entries of each text's
words, turns every hit into the place where the notice would start, and keeps
the places on which the entries agree.  What is left is compared word by word,
and the phrases that a notice cannot lack must be there.  A notice may have a
few words more or less than the known one: hits at neighbouring places add up.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.texts import small_batches, utf8

#: Phrases whose every place counts, with their labels.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Notices with their labels, wording (in lower case, words only) and the phrases that must be in them word for word.
#: Where a phrase has several forms, divided by a bar, one of them is enough.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     " documentation files the software to deal in the software without restriction", ("permission is hereby granted | deal in the software",)),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
     " with the license", ("apache license version 2",)),
    ("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
     " public license as published by the free software foundation either version 3 of the license or at your option any"
     " later version", ("gnu general public license", "version 3 of the license")),
    ("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    ("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
     " public license as published by the free software foundation either version 2 of the license or at your option any"
     " later version", ("gnu general public license", "version 2 of the license")),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", ("lesser general public license version 3",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license v 2 0",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the"
     " following conditions are met", ("redistribution and use | source and binary forms",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
)

#: Identifiers as they stand behind "SPDX-License-Identifier:", with their labels.
IDENTIFIERS = (
    ("mit", "mit"), ("apache-2", "apache 2 0"), ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"), ("lgpl-3", "lgpl 3 0"), ("mpl-2", "mpl 2 0"),
    ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("cc-by", "cc by 4 0"), ("cc-by-sa", "cc by sa 4 0"), ("cc-by-nc", "cc by nc 4 0"),
)
NOTICES += tuple((label, f"spdx license identifier {name}", (f"spdx license identifier {name}",)) for label, name in IDENTIFIERS)

#: By how many words a part of a notice may be out of its place.
SLIP = 2

#: Every byte that is no part of a word becomes a space; upper-case letters become lower-case ones.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def _split(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def word_frequencies(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of every word in the known notices, over all documents."""
    known = {w for _, text, *_ in (*PHRASES, *NOTICES) for w in text.encode().split()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(w for text in utf8(batch.column(0)) for w in known.intersection(_split(text)))
            counted = {b"": batch.num_rows, **seen}
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in counted]), pa.array(counted.values(), pa.int64())], ["word", "n"]
            )

    small_batches(docs)
    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n"))
    held = {w.encode(): n for w, n in counts.collect()}  # one row per licence word
    return {w: math.log((held.get(b"", 0) + 1) / (held.get(w, 0) + 0.5)) for w in known}


class NoticeIndex:
    """The rarest words of each phrase and notice, with their places in it."""

    def __init__(self, idf: dict[bytes, float], anchors: int = 3):
        self.idf = idf
        self.entries = [(label, text.encode().split(), ()) for label, text in PHRASES]
        self.entries += [(label, text.encode().split(), [[f.split() for f in k.encode().split(b"|")] for k in keys]) for label, text, keys in NOTICES]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, (_, text, keys) in enumerate(self.entries):
            rarest = sorted(set(text), key=lambda w: (-idf[w], w))[:anchors]
            places = [(w, i) for i, w in enumerate(text) if w in rarest]
            for word, i in places:
                self.postings[word].append((number, i))
            # All of a phrase must agree; a notice may have lost a word or two, but one rare word alone tells nothing.
            self.needed.append(len(places) if not keys else max(2, len(places) // 2))

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Entries and the places where they would start, on which enough of their rare words agree."""
        votes: Counter[tuple[int, int]] = Counter()
        for i, word in enumerate(words):
            if word in self.postings:
                votes.update((number, i - at) for number, at in self.postings[word])
        for (number, start), n in sorted(votes.items()):
            if self.entries[number][2]:
                n = sum(votes.get((number, start + slip), 0) for slip in range(-SLIP, SLIP + 1))
            if n >= self.needed[number]:
                yield number, start

    def scan(self, text: bytes, least: float) -> tuple:
        """A row of ``FOUND`` without the id."""
        words = _split(text)
        places, base, labels, score = [], set(), set(), 0.0
        for number, start in self.candidates(words):
            label, known, keys = self.entries[number]
            if not keys:
                if start >= 0 and words[start : start + len(known)] == known:
                    places.append(start)
                    base.add(label)
                    score = 1.0
                continue
            there = [w in words[max(0, start + i - SLIP) : max(0, start + i + SLIP + 1)] for i, w in enumerate(known)]
            share = sum(self.idf[w] for w, ok in zip(known, there, strict=True) if ok) / sum(self.idf[w] for w in known)
            near = b" %s " % b" ".join(words[max(0, start - SLIP) : max(0, start + len(known) + SLIP)])
            if share >= least and all(any(b" %s " % b" ".join(form) in near for form in k) for k in keys):
                labels.add(label)
                score = max(score, min(1.0, share))
        ends = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | labels)), score


def scan_licenses(docs: DataFrame, least: float = 0.7) -> DataFrame:
    """Licences named in each whole text of ``docs`` (``doc_id``, ``text``), one row per input row.

    ``n_words``; ``n_base``, the places of the known phrases, with the first and
    last of them (``first_word``, ``last_word``, counted in words from 0, or
    null); ``base_labels``, the phrases' labels; ``labels``, with those of the
    notices found too; and ``score``, the share of the best match's wording that
    is there, weighed by rarity (1 for a phrase, 0 for none).  A notice counts
    from a share of ``least``, and words added or missing in it do not matter
    outside the phrases that tell it from others.

    Case and punctuation do not matter.  Null and empty texts have no words and
    no labels.  Repeated rows are scanned each; other columns are ignored; an
    empty table gives no rows.
    """
    index = NoticeIndex(word_frequencies(docs))
    names = [c.split()[0] for c in FOUND.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [index.scan(text, least) for text in utf8(batch.column(1))]
            columns = [[row[k] for row in rows] for k in range(7)]
            found = [pa.array(c, kind) for c, kind in zip(columns, kinds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND)
