"""Finds personal data: known forms first, then what stands in the same contexts as they do.

Addresses and numbers of well-defined form are the seeds.  The words in front of
them are patterns, and other number-like tokens behind the same words are
candidates.  Patterns and the values behind them form a graph, on which trust
spreads from the seeds: a pattern is as good as the values behind it, and the
values that it brings up lead to patterns that no seed has.  Values behind
trusted patterns are personal data too.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.texts import let, staged

#: Kinds in the order in which spans with one start are listed, each with its pattern.  Repetitions do not give back
#: characters where that cannot help, and an address begins where its run of letters does, or where the last one ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: The key before a value, as in ``id=123456``, and digit groups joined by spaces, brackets or hyphens, six digits in all.
#: A token is either of these or an unbroken one with six digits or more (fewer are years, versions or amounts).
GROUPS = r"(?=(?:[\x20()-]*[0-9]){6})\(?[0-9]++(?:[\x20()-]{1,3}[0-9]{2,}+)*+(?![^\x20\x09-\x0D.,;:!?)\"'])"
TOKEN = (
    r"(?<![^\x20\x09-\x0D])(?:(?:[^\x20\x09-\x0D0-9]*[:=#][\"'(]*)?" + GROUPS
    + r"|(?:[^\x20\x09-\x0D0-9]*+[0-9]){6}[^\x20\x09-\x0D]*+)"
)
KEY = r"^[^0-9]*[:=#][\"'(]*"

SPAN = "struct<start:int,kind:int,end:int>"


def _matches(text: Column, pattern: str) -> Column:
    """``start``, ``found`` and ``before`` (the text since the last match) of each match; places count characters."""

    def placed(parts: Column, found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,found:string,before:string>>").alias("all"))

        def add(so_far: Column, x: Column) -> Column:
            begin = so_far["at"] + F.length(x["before"])
            one = F.struct(begin.alias("start"), x["found"].alias("found"), x["before"].alias("before"))
            return F.struct((begin + F.length(x["found"])).alias("at"), F.concat(so_far["all"], F.array(one)).alias("all"))

        pairs = F.zip_with(F.slice(parts, 1, F.size(found)), found, lambda b, f: F.struct(b.alias("before"), f.alias("found")))
        return F.aggregate(pairs, start, add, lambda x: x["all"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: placed(F.split(text, pattern, -1), f))


def _valid(kind: str, found: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        # Leading zeros aside, a part has at most three digits; longer ones are no numbers to compare.
        part = lambda x: let(F.regexp_replace(x, "^0+(?=.)", ""), lambda d: (F.length(d) <= 3) & (F.lpad(d, 3, "0") <= "255"))
        return F.forall(F.split(found, r"\."), part)
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(10, 15)

    def luhn(backwards: Column) -> Column:
        value = lambda i: F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = lambda i: F.when(i % 2 == 0, 2 * value(i) - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
        total = F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), lambda s, i: s + doubled(i))
        return total % 10 == 0

    return F.when(F.length(digits).between(14, 19), let(F.reverse(digits), luhn)).otherwise(False)


def _context(match: Column, key: Column | str = "") -> Column:
    """What names a value: a key right before it, else the last two words, else the only word before it on its line.

    ``key`` is the part of the match that stands before the value.  Null where nothing does.
    """
    before = match["before"]
    at_start = (match["start"] == F.length(before)) & (F.length(before) <= 80)
    near = F.concat(F.when(at_start, "\n").otherwise(""), F.right(before, F.lit(80)), F.lit(key) if isinstance(key, str) else key)
    forms = (
        r"([^\x20\x09-\x0D0-9]*[:=#][\"'(]*)\z",
        r"([^\x20\x09-\x0D]+[\x20\x09]+[^\x20\x09-\x0D]+)[\x20\x09]+\z",
        r"\n[\x20\x09]*([^\x20\x09-\x0D]+)[\x20\x09]+\z",
    )
    return let(near, lambda x: F.lower(F.coalesce(*[F.nullif(F.regexp_extract(x, form, 1), F.lit("")) for form in forms])))


def _of_form(text: Column, number: int, kind: str) -> Column:
    """The valid spans of one kind, with a hash of their value and their context."""
    described = F.transform(
        F.filter(_matches(text, FORMS[kind]), lambda m: _valid(kind, m["found"])),
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), (m["start"] + F.length(m["found"])).alias("end"),
            F.xxhash64(m["found"]).alias("value"), _context(m).alias("context"),
        ),
    )
    maybe = F.contains(text, F.lit("@")) if kind == "email" else F.rlike(text, F.lit("[0-9]"))
    return F.when(maybe, described).otherwise(F.array())


def _spans(docs: DataFrame) -> DataFrame:
    """Per row: ``seeds`` of known form and ``others``, the remaining tokens with digits, each with its context.

    Values are kept as hashes only.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = [_of_form(text, number, kind) for number, kind in enumerate(FORMS)]
    value = lambda m, key: F.regexp_replace(F.substring(m["found"], F.length(key) + 1, F.length(m["found"])), r"[^0-9A-Za-z]+\z", "")
    tokens = F.transform(
        _matches(text, TOKEN),
        lambda m: let(
            F.regexp_extract(m["found"], KEY, 0),
            lambda key: F.struct(
                (m["start"] + F.length(key)).alias("start"), F.lit(-1).alias("kind"),
                (m["start"] + F.length(key) + F.length(value(m, key))).alias("end"),
                F.xxhash64(value(m, key)).alias("value"), _context(m, key).alias("context"),
            ),
        ),
    )
    tokens = F.filter(tokens, lambda t: t["context"].isNotNull())
    rows = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*kinds).alias("seeds"),
        F.when(F.rlike(text, F.lit("[0-9]")), tokens).otherwise(F.array()).alias("tokens"),
    )
    apart = lambda t: ~F.exists("seeds", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    return rows.select("doc_id", "row", "seeds", F.filter("tokens", apart).alias("others"))


def trusted_patterns(spans: DataFrame, rounds: int = 3, least: float = 0.5, min_values: int = 3) -> DataFrame:
    """The contexts (``context``, ``kind``) behind which values are personal data of a kind.

    A pattern's trust in a kind is the sum of what the different values behind it are
    trusted to be of that kind, shared among all values there.  It takes ``min_values``
    trusted ones and a trust of ``least``.  At first only values of known form are
    trusted.  In each round trusted patterns pass their trust on to the other values
    behind them, which can then speak for further patterns, but never for the pattern
    that brought them up.
    """
    seeds = spans.select(F.explode("seeds").alias("s")).select("s.context", "s.value", "s.kind")
    others = spans.select(F.explode("others").alias("s")).select("s.context", "s.value")
    edges = seeds.select("context", "value").unionByName(others).where("context is not null").distinct()
    edges = staged(edges, "personal_data")
    trusted = seeds.groupBy("value", "kind").agg(F.lit(1.0).alias("trust"), F.lit(None).cast("string").alias("source"))
    trusted = staged(trusted, "personal_data")
    for last in [False] * (rounds - 1) + [True]:
        speaks = F.col("source").isNull() | (F.col("source") != F.col("context"))
        backed = edges.join(trusted, "value").where(speaks).groupBy("context", "kind").agg(F.count("*").alias("n"), F.sum("trust").alias("sum"))
        backed = staged(backed.where(F.col("n") >= min_values), "personal_data")
        behind = edges.join(backed.select("context").distinct(), "context").groupBy("context").agg(F.count("*").alias("all"))
        patterns = backed.join(behind, "context").select("context", "kind", (F.col("sum") / F.col("all")).alias("trust"))
        best = F.max(F.struct("trust", (-F.col("kind")).alias("first"))).alias("best")
        patterns = patterns.where(F.col("trust") >= least).groupBy("context").agg(best)
        patterns = staged(patterns.select("context", (-F.col("best.first")).alias("kind"), "best.trust"), "personal_data")
        if not last:
            found = edges.join(patterns, "context").join(trusted.select("value"), "value", "left_anti")
            best = F.max(F.struct("trust", (-F.col("kind")).alias("first"), "context")).alias("best")
            found = found.groupBy("value").agg(best)
            found = found.select("value", (-F.col("best.first")).alias("kind"), "best.trust", F.col("best.context").alias("source"))
            trusted = staged(trusted.unionByName(found), "personal_data")
    return patterns.select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each whole text of ``docs`` (``doc_id``, ``text``), one row per input row.

    ``known``: the spans of known form, and ``spans``: those and the ones found
    by their context, as arrays of ``start``, ``kind`` (its place in ``FORMS``)
    and ``end`` in order.  Places count characters from 0, and ends are
    exclusive.  Null and empty texts have no spans; repeated rows are searched
    each; other columns are ignored; an empty table gives no rows.
    """
    spans = staged(_spans(docs), "personal_data")
    patterns = staged(trusted_patterns(spans).withColumnRenamed("context", "pattern"), "personal_data")
    found = spans.select("row", F.explode("others").alias("s")).join(patterns, F.col("s.context") == F.col("pattern"))
    found = found.groupBy(F.col("row").alias("of")).agg(
        F.collect_list(F.struct("s.start", "kind", "s.end")).cast(f"array<{SPAN}>").alias("more")
    )
    known = F.sort_array(F.transform("seeds", lambda s: F.struct(s["start"], s["kind"], s["end"]))).cast(f"array<{SPAN}>")
    more = F.coalesce("more", F.array().cast(f"array<{SPAN}>"))
    rows = spans.select("doc_id", "row", known.alias("known")).join(staged(found, "personal_data"), F.col("row") == F.col("of"), "left")
    return rows.select("doc_id", "known", F.sort_array(F.concat("known", more)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, FORMS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
