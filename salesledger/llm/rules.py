"""Quality rules learned from labelled documents: an ordered list of threshold conditions that reject.

Sequential covering learns one rule at a time.  A rule grows by the condition
that best tells bad from good among the documents it still covers, is pruned on
documents it was not grown on, and takes what it covers out of the running.  The
list becomes a Spark ``CASE WHEN`` that anyone can read.  Everything is
DataFrame operations; only counts by threshold come back from them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.texts import let, staged, words

#: Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more."""
    hashes = F.when(
        F.size(tokens) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - 3),
            lambda i: F.struct(F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i")),
        ),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))

    def places(in_order: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(in_order, at)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(in_order, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def covered(found: Column) -> Column:
        new = F.transform(found, lambda at, j: F.least(F.coalesce(F.get(found, j + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return let(F.sort_array(hashes), lambda in_order: let(places(in_order), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that rules are made of, for each row: ``doc_id`` and

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_lines``,
    the lines with a word, and ``n_dup_lines``, those equal to an earlier one;
    ``n_repeat_words``, the words in three-word windows that occur twice or
    more; and ``n_capitals`` and ``n_marks`` (A to Z; ! and ?).  A null text
    has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = lambda pattern: F.size(F.split(text, pattern)) - 1
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = let(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    both = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    rows = docs.select(
        F.col("doc_id"), counts.alias("c"), both.alias("l"), number(SYMBOLS).alias("n_symbols"),
        number("[A-Z]").alias("n_capitals"), number("[!?]").alias("n_marks"),
    )
    names = ["c.n_words", "c.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "c.n_repeat_words", "n_capitals", "n_marks"]
    return rows.select("doc_id", *[F.col(n).cast("long").alias(n.split(".")[-1]) for n in names])


#: What a rule may put a threshold on, as SQL over the counts.
MEASURES = {
    "symbols per character": "n_symbols / greatest(word_chars, 1)",
    "capitals per character": "n_capitals / greatest(word_chars, 1)",
    "marks per word": "n_marks / greatest(n_words, 1)",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "share of repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
    "words per line": "n_words / greatest(n_lines, 1)",
    "words": "n_words",
}


@dataclass(frozen=True)
class Condition:
    """A measure on one side of a threshold."""

    measure: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.at_least else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def keeps(rules: list[Rule]) -> Column:
    """The decision list as an expression over the counts: false where a rule applies, else true."""
    cases = " ".join(f"WHEN {' AND '.join(map(str, rule))} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END") if rules else F.lit(True)


def _covers(rule: Rule) -> Column:
    return F.expr(" AND ".join(map(str, rule)) or "true")


def _best_condition(covered: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition with the greatest information gain for bad documents among those covered."""
    bins = F.array(
        *[F.expr(f"size(filter(array({', '.join(f'{t!r}D' for t in thresholds[m])}), t -> t <= {MEASURES[m]}))") for m in MEASURES]
    )
    counts = covered.select("bad", F.posexplode(bins).alias("m", "bin")).groupBy("m", "bin").agg(F.sum("bad"), F.count("*")).collect()
    best, gain = None, 1e-9
    for m, name in enumerate(MEASURES):
        own = {b: (bad, n - bad) for at, b, bad, n in counts if at == m}
        p0, n0 = (sum(x[i] for x in own.values()) for i in (0, 1))
        if not p0 or not n0:
            continue
        for i, threshold in enumerate(thresholds[name]):
            for at_least in (True, False):
                side = [x for b, x in own.items() if (b > i) == at_least]
                p, n = sum(x[0] for x in side), sum(x[1] for x in side)
                g = p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0
                if g > gain:
                    best, gain = Condition(name, at_least, threshold), g
    return best


def _between(values: list[float]) -> list[float]:
    """Thresholds half-way between neighbouring values, so that new documents near a class's edge stay on its side."""
    return [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]


def learn_rules(
    statistics: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_rules: int = 8, max_conditions: int = 3,
    min_precision: float = 0.9,
) -> list[Rule]:
    """Learn the rules that reject documents labelled 0 (``labels``: ``doc_id``, ``quality``) from their counts.

    At most ``max_rows`` labelled documents are used, picked by a hash of their
    id; a third of them judge the rules.  A rule must be right about
    ``min_precision`` of what it covers there.  Without documents of both
    classes there are no rules.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"))
    known = staged(known.orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows), "rules")
    rows = statistics.join(known, F.col("doc_id") == F.col("labelled"))
    rows = rows.withColumn("bad", (F.col("quality") == 0).cast("int")).withColumn("judge", F.pmod(F.xxhash64("labelled", F.lit("judge")), F.lit(3)) == 0)
    rows = staged(rows.drop("labelled", "quality"), "rules").coalesce(8)

    at = F.array(*[F.lit(q) for q in (0.0, 0.01, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99, 1.0)])
    cuts = rows.groupBy("bad").agg(*[F.percentile(F.expr(sql), at) for sql in MEASURES.values()]).collect()
    if len(cuts) < 2:
        return []
    thresholds = {m: _between(sorted({float(t) for row in cuts for t in row[i + 1]})) for i, m in enumerate(MEASURES)}

    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(keeps(rules))
        rule: Rule = ()
        while len(rule) < max_conditions and (more := _best_condition(left.where(~F.col("judge")).where(_covers(rule)), thresholds)):
            rule += (more,)
        if not rule:
            break
        # Pruning: the shortest beginning of the rule that judges best.
        judged = left.where("judge").agg(
            *[F.sum(F.when(_covers(rule[: i + 1]), x)) for i in range(len(rule)) for x in (F.col("bad"), 1 - F.col("bad"))]
        ).first()
        scores = [((judged[2 * i] or 0), (judged[2 * i + 1] or 0)) for i in range(len(rule))]
        precision = [(p + 1) / (p + n + 1.1) if p else 0 for p, n in scores]
        best = precision.index(max(precision))
        if not scores[best][0] or scores[best][0] < min_precision * sum(scores[best]):
            break
        rules.append(rule[: best + 1])
    return rules


def judge_documents(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """The counts of every document, from ``text_statistics``, with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows.  ``kept``: neither that nor rejected by a rule.  Null and empty
    texts fail; repeated rows are judged each; an empty table gives no rows.
    """
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~failed & keeps(rules))
