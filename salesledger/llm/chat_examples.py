r"""Turns conversations into training examples, one for every reply, in which only that reply is learned.

A turn is written as its role and its text between markers::

    <turn>user
    What is it?
    </turn>

Markers inside a text get a backslash in front, and one more for each that is
there already, so the texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.conversations import turns_in_order

OPEN, CLOSE = "<turn>", "\n</turn>\n"

#: Markers with the backslashes in front of them, looked for from the first backslash on.
MARKER = r"(\\*+</?turn>)"


def escaped(text: Column) -> Column:
    """``text`` with its markers disarmed."""
    return F.regexp_replace(text, rf"(?<!\\){MARKER}", r"\\$1")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, rf"(?<!\\)\\{MARKER}", "$1")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def chat_examples(rows: DataFrame, reply: str = "assistant") -> DataFrame:
    """Training examples from ``rows`` (``conv_id``, ``turn``, ``role``, ``text``), numbered per conversation.

    Every turn of the role ``reply`` gives one ``example``: ``text`` holds all turns
    up to it, and the characters from ``loss_start`` up to ``loss_end`` (from 0, end
    exclusive) are the reply, the only part to learn.  Turns behind the last reply
    end in one more example without such a part (both are null), so that no turn is
    lost; leave it out for training.

    Null roles and texts are empty.  Turns without a number come first; turns with
    the same one are in the order of their roles and texts, and repeated rows are
    turns of their own.  A null ``conv_id`` is a conversation too.  Other columns are
    ignored; an empty table gives no rows.  A conversation's examples take room by the
    square of its replies, since each repeats what came before.
    """
    text = F.transform("turns", lambda t: escaped(F.coalesce(t["text"].cast("string"), F.lit(""))))
    role = F.transform("turns", lambda t: F.coalesce(t["role"].cast("string"), F.lit("")))
    whole = turns_in_order(rows).select("conv_id", text.alias("texts"), role.alias("roles")).select(
        "conv_id", "roles", F.transform("texts", F.length).alias("lengths"),
        F.zip_with("roles", "texts", lambda r, t: F.concat(F.lit(OPEN), _one_line(r), F.lit("\n"), t, F.lit(CLOSE))).alias("written"),
    )
    last = F.size("roles") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("roles", i) == reply) | (i == last))
    each = whole.select("*", F.posexplode(ends).alias("example", "end"))
    each = each.withColumn("text", F.array_join(F.slice("written", 1, F.col("end") + 1), ""))
    learned = F.when(F.get("roles", "end") == reply, F.length("text") - len(CLOSE))
    return each.select(
        "conv_id", "example", "text", (learned - F.get("lengths", "end")).alias("loss_start"), learned.alias("loss_end")
    )


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) written in an example's text."""
    written = F.filter(F.split(text, CLOSE), lambda x: x != "")
    return F.transform(written, lambda x: F.struct(
        _role(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(x, F.locate("\n", x) + 1)).alias("text"),
    ))


def learned_text(text: str = "text") -> Column:
    """The reply that an example teaches, as it was before it was written; null if it teaches none."""
    return unescaped(F.substr(text, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
