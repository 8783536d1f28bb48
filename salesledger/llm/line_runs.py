"""Removes passages that repeat across documents, by prefix doubling over their words.

Prefix doubling names every place of a text by the 1, 2, 4, ... words from there on,
up to ``min_words``.  Places with equal names hold the same passage, so all places in
a longer copy have equal names too, wherever it starts in a line.  To spare naming and
comparing every place, some words are anchors, chosen by their own content, so copies
have the same anchors.  Only windows whose first anchor occurs again, with the words
behind it, can have a copy.  Words in windows that an earlier place holds are
deleted.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.texts import SPACES, let, staged

#: A document is told apart by its id and its text, so rows that share an id stay separate.
DOC = ["doc", "version"]

#: One word in so many is an anchor, and it is compared together with the words behind it, so many in all.
ANCHOR_EVERY = 12
ANCHOR_WORDS = 8

#: Splits a text in front of every word, so that a piece is a word with the white space behind it.
BEFORE_WORDS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def _key(docs: DataFrame) -> list[Column]:
    """Documents come in the order of their ids; a null id comes last."""
    last = F.lit((1 << 63) - 1)
    return [F.coalesce(docs["doc_id"].cast("long"), last).alias("doc"), F.xxhash64(docs["text"]).alias("version")]


def _words(docs: DataFrame) -> Column:
    # Without white space at its ends a text splits into words only, but for a blank one.
    return F.split(F.btrim(docs["text"].cast("string"), F.lit(" \t\n\x0b\f\r")), SPACES)


def _anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """``start`` to ``until`` are the windows with the same first anchor; ``gram`` hashes the words from there.

    A window without an anchor stands alone, and ``gram`` hashes all its words.
    """
    held = min(ANCHOR_WORDS, min_words)
    reach = min_words - held + 1  # an anchor and the words behind it lie in the windows of so many starts
    end = F.size("words") - held + 1
    # Pairs of words choose more evenly than words, some of which are frequent.
    pair = lambda w, i: F.hash(w, F.get("words", i + min(1, held - 1)))
    marked = F.transform("words", lambda w, i: F.when(pair(w, i) % ANCHOR_EVERY == 0, i))
    chosen = F.concat(F.array(F.lit(-1)), F.filter(marked, lambda i: i < end))
    rows = docs.select(*_key(docs), _words(docs).alias("words"))
    rows = rows.select("*", F.when(F.size("words") >= min_words, chosen).alias("chosen"))
    # Exploding, unlike functions over arrays, runs as compiled code.  The outer form keeps Spark from splitting the texts twice.
    rows = rows.select("*", F.posexplode_outer("chosen").alias("k", "anchor"))
    behind = F.coalesce(F.get("chosen", F.col("k") + 1), end)
    alone = F.when(behind - F.col("anchor") > reach, F.sequence(F.col("anchor") + 1, behind - reach)).otherwise(F.array().cast("array<int>"))
    rows = rows.select("*", F.explode_outer(F.when(F.col("k") > 0, F.concat(F.array("anchor"), alone)).otherwise(alone)).alias("at"))
    start = F.greatest(F.get("chosen", F.col("k") - 1) + 1, F.col("at") - reach + 1)
    own = F.col("at") != F.col("anchor")
    rows = rows.select(
        *DOC, F.when(own, F.col("at")).otherwise(start).alias("start"), F.least("at", F.size("words") - min_words).alias("until"),
        F.slice("words", F.col("at") + 1, F.when(own, min_words).otherwise(held)).alias("held"),
    )
    return rows.where("start <= until").select(*DOC, "start", "until", F.xxhash64("held").alias("gram"))


def _names(words: Column, held: int) -> Column:
    """A name for the ``held`` words from every place on, equal where these words are; ``held`` is a power of two.

    Prefix doubling: names for 2, 4, 8, ... words are made of two names for half as many.
    The last ``held - 1`` names are of no use.
    """

    def longer(names: Column, n: int) -> Column:
        if n == held:
            return names
        both = F.zip_with(names, F.slice(names, n + 1, F.size(names)), lambda a, b: F.xxhash64(a, b))
        return let(both, lambda x: longer(x, 2 * n))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda x: longer(x, 1))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Names of the windows that may have a copy, each with the place (``i``) of its first word.

    Of documents with the same text only the first is looked at.
    """
    rows = staged(_anchors(docs, min_words), "line_runs")
    differ = lambda c: F.min(c) != F.max(c)
    often = rows.groupBy("gram").agg((differ("version") | differ("start")).alias("often")).where("often")
    shared = rows.join(staged(often.select("gram"), "line_runs"), "gram")
    starts = shared.groupBy("version").agg(F.min("doc").alias("doc"), F.collect_set(F.struct("start", "until")).alias("starts"))
    starts = staged(starts, "line_runs").hint("shuffle_hash")
    doc, version = _key(docs)
    both = docs.join(starts, (doc == starts["doc"]) & (version == starts["version"]))
    # The last doublings are only made where they are needed, all at once: a window's name joins those of the words in it.
    held = 1 << max(min_words.bit_length() - 3, 0)
    parts = [*range(0, min_words - held, held), min_words - held]
    named = both.select(starts["doc"], starts["version"], "starts", _names(_words(docs), held).alias("names"))
    named = named.select(*DOC, "names", F.explode("starts").alias("s"))
    named = named.select(*DOC, "names", F.explode(F.sequence("s.start", "s.until")).alias("i"))
    window = F.xxhash64(*[F.get("names", F.col("i") + n) for n in parts])
    return staged(named.select(*DOC, "i", window.alias("window")), "line_runs")


def _whole_copies(docs: DataFrame) -> DataFrame:
    """The documents whose text an earlier one has too."""
    keys = docs.where("text is not null").select(*_key(docs)).distinct()
    first = keys.groupBy("version").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, "version").where("doc > first").select(*DOC)


def _copied_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document, the ``runs`` of words (``first`` to ``last``) that an earlier place already holds."""
    windows = _windows(docs, min_words)
    place = F.struct(*DOC, "i")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("other"))
    first = staged(first.where("first != other").drop("other"), "line_runs")
    apart = (F.col("first.doc") != F.col("doc")) | (F.col("first.version") != F.col("version"))
    later = windows.join(first, "window").where((place > F.col("first")) & (apart | (F.col("i") >= F.col("first.i") + min_words)))
    starts = later.groupBy(*DOC).agg(F.array_sort(F.collect_set("i")).alias("starts"))

    def runs(at: Column) -> Column:
        begin = F.filter(at, lambda i, j: F.coalesce(i - F.get(at, j - 1) > min_words, F.lit(True)))
        end = F.filter(at, lambda i, j: F.coalesce(F.get(at, j + 1) - i > min_words, F.lit(True)))
        return F.zip_with(begin, end, lambda a, b: F.struct(a.alias("first"), (b + min_words - 1).alias("last")))

    return starts.select(*DOC, let(F.col("starts"), runs).alias("runs"))


def _cut(text: Column, runs: Column) -> Column:
    """``text`` without the runs, and the number of ``lines`` they lay in; a line that is cut whole goes with its break."""

    def without(pieces: Column) -> Column:
        # The first piece is the white space before the first word.
        def part(run: Column, k: Column) -> Column:
            begin = F.coalesce(F.get(runs, k - 1)["last"] + 2, F.lit(0))
            before = F.array_join(F.slice(pieces, begin + 1, run["first"] - begin + 1), "")
            at_line_start = F.contains(F.get(pieces, run["first"]), F.lit("\n"))
            behind = F.regexp_extract(F.get(pieces, run["last"] + 1), r"\n[\x20\x09-\x0D]*\z", 0)
            held = F.split(F.array_join(F.slice(pieces, run["first"] + 2, run["last"] - run["first"] + 1), ""), "\n")
            return F.struct(
                F.when(at_line_start, F.concat(F.regexp_replace(before, r"(?<=\n)[\x20\x09]+\z", ""), F.substring(behind, F.lit(2), F.length(behind))))
                .otherwise(F.concat(before, behind)).alias("text"),
                F.size(F.filter(held, lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))).alias("lines"),
            )

        def joined(parts: Column) -> Column:
            rest = F.slice(pieces, F.element_at(runs, -1)["last"] + 3, F.size(pieces))
            whole = F.concat(F.array_join(parts["text"], ""), F.array_join(rest, ""))
            return F.struct(
                let(whole, lambda x: F.substring(x, F.lit(2), F.length(x) - 2)).alias("text"),
                F.aggregate(parts["lines"], F.lit(0), lambda a, b: a + b).alias("lines"),
            )

        return let(F.transform(runs, part), joined)

    # A line break on either side makes the first and the last line like all others.
    return let(F.split(F.concat(F.lit("\n"), text, F.lit("\n")), BEFORE_WORDS), without)


def drop_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every passage of ``min_words`` or more words that an earlier document holds too.

    "Earlier" is by ``doc_id``, then by place in the text, so the first copy
    always stays.  Returns the rows and columns of ``docs`` with the shortened
    ``text``, plus ``removed_lines``, the number of lines that each deleted
    passage lay in, wholly or in part.  A document that is all copies keeps its
    row with an empty text.

    Passages may start and end inside lines.  Words count as equal when all
    their characters are; the white space between them does not matter.  Null
    and empty texts stay as they are.  Rows with a null id count as last, and
    rows that repeat both id and text count as one document.
    """
    # Hashing the short runs spares sorting the texts, and the plan is the same at every size.
    runs = _copied_words(docs, min_words).unionByName(_whole_copies(docs), allowMissingColumns=True)
    runs = staged(runs.withColumn("copied", F.lit(True)), "line_runs").hint("shuffle_hash")
    doc, version = _key(docs)
    both = docs.join(runs, (doc == runs["doc"]) & (version == runs["version"]), "left")
    words = F.size(_words(docs))
    every = F.when(words >= min_words, F.array(F.struct(F.lit(0).alias("first"), (words - 1).alias("last"))))
    cut = F.when(runs["copied"], let(F.coalesce(runs["runs"], every), lambda r: F.when(r.isNotNull(), _cut(docs["text"].cast("string"), r))))
    kept = [docs[c] for c in docs.columns if c != "removed_lines"]
    rows = both.select(F.struct(*kept).alias("row"), cut.alias("cut"))
    text = F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(F.col("cut.text"))
    return rows.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce("cut.lines", F.lit(0)).alias("removed_lines"),
    )
