"""Repairs the turn order of damaged conversations at least cost, and tells how it did.

Every turn becomes one symbol: what its role starts with, and whether it must
go or is cut off.  A repaired conversation is empty or an optional system turn
and then user and assistant turns by turns, so there are four states to be in
between two turns.  What a turn may cost from state to state is a small table,
and costs add up along a conversation by min-plus products of these tables.
Equal symbols in a row are passed over at once, by products for 1, 2, 4, ... of
them that are computed once; then the cheapest edits are read off from the start.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost.  A turn that is cut off costs CUT_OFF more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

#: States between two turns: nothing yet, behind a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

#: The state behind a turn that is inserted or given a new role; it can only be the one that is due.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Cost of ending in each state: a system or a user turn still lacks what must follow it.
END = (0, 2 * INSERT, INSERT, 0)

#: The symbol of a turn that must be deleted.  Others are the first letter of the role, as a capital if cut off.
GONE = "-"

Costs = tuple[float, ...]


def _edits(symbol: str, state: int) -> list[tuple[str, int, float]]:
    """The edits of one turn in a state: letter, next state, cost."""
    found = [("D", state, DELETE)]
    if symbol != GONE:
        more = CUT_OFF if symbol.isupper() else 0
        own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
        if own == DUE[state] or (own == SYSTEM and state == START):
            found.append(("K", own, KEEP + more))
        found.append(("R", DUE[state], REROLE + more))
    return found


@lru_cache
def _table(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Least cost from state to state over 2**doublings equal turns, with inserts in front of them."""
    if doublings:
        half = _table(symbol, doublings - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, state, spent = [float("inf")] * 4, start, 0
        for _ in range(3):  # more inserts only come back to a state that was there before
            for _, after, cost in _edits(symbol, state):
                row[after] = min(row[after], spent + cost)
            state, spent = DUE[state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, number: int, behind: Costs) -> Costs:
    """Least cost to the end of the conversation from in front of ``number`` equal turns, given that from behind them."""
    for k in range(number.bit_length()):
        if number >> k & 1:
            behind = tuple(min(c + b for c, b in zip(row, behind, strict=True)) for row in _table(symbol, k))
    return behind


@lru_cache(maxsize=1 << 16)
def plan_repair(symbols: str) -> tuple[int, str, list[int], list[str | None]]:
    """The cheapest edits of a conversation; of several, those whose letters come first in the alphabet.

    Returns the cost, one letter per edit (Keep, Rerole, Delete, Insert), the
    place of the turn that each edit is about (-1 for an insert), and the role
    that it gives (null for the turn's own).
    """
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    behind = [END]
    for symbol, number in reversed(runs):
        behind.append(_before(symbol, number, behind[-1]))
    cost, state, at = behind[-1][START], START, 0
    letters, places, roles = [], [], []

    def note(letter: str, place: int, role: str | None) -> None:
        letters.append(letter)
        places.append(place)
        roles.append(role)

    for (symbol, number), end in zip(runs, behind[-2::-1], strict=True):
        now = _before(symbol, number, end)
        for left in reversed(range(number)):
            after = _before(symbol, left, end)
            while True:
                options = [(e, to, c + after[to]) for e, to, c in _edits(symbol, state)]
                options.append(("I", DUE[state], INSERT + now[DUE[state]]))
                letter, state = min((e, to) for e, to, c in options if c == now[state])
                note(letter, -1 if letter == "I" else at, ROLES[state] if letter in "IR" else None)
                if letter != "I":
                    break
            now, at = after, at + 1
    while END[state]:
        state = DUE[state]
        note("I", -1, ROLES[state])
    return int(cost), "".join(letters), places, roles


def turns_in_order(rows: DataFrame, *more: str) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (``turn``, ``role``, ``text`` and ``more``), null turn numbers first."""
    turn = F.struct("turn", "role", "text", *more)
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _plans(symbols: pa.Array) -> pa.Array:
    plans = [plan_repair(x) for x in symbols.to_pylist()]
    cost, edits, places, roles = zip(*plans, strict=True) if plans else ((), (), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(cost, pa.int64()), pa.array(edits, pa.string()), pa.array(places, pa.list_(pa.int32())), pa.array(roles, pa.list_(pa.string()))],
        ["cost", "edits", "places", "roles"],
    )


def _fault(again: Column) -> Column:
    space = r"\x20\x09-\x0D"
    return (
        F.when(~F.rlike("text", F.lit(f"[^{space}]")), "blank")
        .when(again, "duplicate")
        .when(F.rlike("text", F.lit(rf"[^.!?{space}][{space}]*\z")), "truncated")
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair every conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``), one result row per ``conv_id``.

    ``gaps`` counts the turn numbers missing between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault, each under
    its first one; ``illegal`` the neighbours whose roles may not follow each other.
    ``cost`` and ``edits`` tell the cheapest repair (see :func:`plan_repair`), and
    ``repaired`` lists the turns (``role``, ``text``) that it leaves, inserted ones
    with an empty text.  Blank turns, and those that repeat an earlier one's role
    and text, are always deleted.

    Null roles and texts are empty, and a null ``conv_id`` is a conversation of its
    own.  Turns without a number come first; turns with the same one are in the
    order of their roles and texts.  Other columns are ignored; an empty table gives
    no rows.  A conversation is held as one row, however many others there are.
    """
    filled = rows.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    # Dealt out by conversation once; the steps below need no other order between machines.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    again = filled.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    marked = again.withColumn("fault", _fault(F.col("again"))).withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    )
    planned = F.arrow_udf(_plans, "cost long, edits string, places array<int>, roles array<string>")
    whole = turns_in_order(marked, "again", "fault", "symbol").withColumn("plan", planned(F.array_join("turns.symbol", "")))
    number = lambda fault: F.size(F.filter("turns.fault", lambda f: f == fault)).cast("long").alias(fault)
    numbers = F.array_compact("turns.turn")
    gaps = F.array_max(numbers).cast("long") - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    initials = F.transform("turns.role", lambda r: F.substring(r, 1, 1))
    legal = lambda a, b: F.concat(a, b).isin("su", "ua", "au")
    illegal = F.size(F.filter(F.col("initials"), lambda x, i: (i > 0) & ~legal(F.get("initials", i - 1), x)))
    edited = F.transform("plan.places", lambda at, i: F.struct(
        F.coalesce(F.get("plan.roles", i), F.get("turns.role", at)).alias("role"),
        F.coalesce(F.get("turns.text", at), F.lit("")).alias("text"),
    ))
    left = F.filter(edited, lambda _, i: F.substring(F.col("plan.edits"), i + 1, F.lit(1)) != "D")
    return whole.withColumn("initials", initials).select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *map(number, ("blank", "duplicate", "truncated")),
        illegal.cast("long").alias("illegal"), "plan.cost", "plan.edits", left.alias("repaired"),
    )
