"""Conversation repair against every possible edit; chat examples by round trip.  All turns are made up for the tests."""

import itertools
import random

from salesledger.llm.chat_examples import chat_examples, learned_text, read_turns
from salesledger.llm.conversations import plan_repair, repair_conversations
from pyspark.sql import functions as F

ROWS = "conv_id long, turn int, role string, text string, plan string"


def _legal(roles: str) -> bool:
    rest = roles.removeprefix("s")
    return roles == "" or (rest != "" and len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2))


def _cheapest(symbols: str) -> tuple[int, str]:
    """By trying all edits of every turn, with up to two inserts in front of each turn and at the end."""
    inserts = [("", "", 0), *(("I" * len(r), r, 5 * len(r)) for r in ("u", "a", "ua", "au"))]
    per_turn = []
    for symbol in symbols:
        own = [("D", "", 2)]
        if symbol != "-":
            cut = 5 * symbol.isupper()
            own += [("K", symbol.lower(), cut), ("R", "u", 1 + cut), ("R", "a", 1 + cut)]
        per_turn += [inserts, own]
    found = []
    for choice in itertools.product(*per_turn, inserts):
        if _legal("".join(c[1] for c in choice)):
            found.append((sum(c[2] for c in choice), "".join(c[0] for c in choice)))
    return min(found)


def test_plan_is_the_cheapest_of_all():
    rng = random.Random(3)
    for n in range(4):
        every = list(itertools.product("suaxSUA-", repeat=n))
        for symbols in every if n < 3 else rng.sample(every, 40):
            cost, edits, places, roles = plan_repair("".join(symbols))
            assert (cost, edits) == _cheapest("".join(symbols)), symbols
            assert len(places) == len(roles) == len(edits)
            assert [p for p in places if p >= 0] == list(range(n))


def test_long_runs_cost_the_same_in_pieces():
    rng = random.Random(5)
    for _ in range(20):
        symbols = "".join(rng.choice("suaxUA-") * rng.randint(1, 90) for _ in range(5))
        cost, edits, places, roles = plan_repair(symbols)
        left, spent = "", 0
        for letter, at, role in zip(edits, places, roles, strict=True):
            spent += {"K": 0, "R": 1, "D": 2, "I": 5}[letter] + 5 * (letter in "KR" and symbols[at].isupper())
            left += "" if letter == "D" else (role or symbols[at].lower())[0]
        assert _legal(left) and spent == cost


def test_repair(spark):
    rows = [
        (1, 0, "user", "Hi.", ""), (1, 1, "user", "Hi.", ""), (1, 2, "assistant", "Yes", ""), (1, 5, "assistant", " \t", ""),
        (2, None, "system", "Be kind.", ""), (2, 1, "user", "So?", ""), (2, 2, "user", "Well.", ""),
        (3, 0, None, None, ""), (None, 7, "assistant", "Ok!", ""), (None, None, "user", "Q?", ""),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, ROWS)).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 2, 2 + 2 + 2 + 2, "DDDD")
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 1, 1, "KKR")
    assert [tuple(t) for t in found[2].repaired] == [("system", "Be kind."), ("user", "So?"), ("assistant", "Well.")]
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 0, 2, "D") and found[3].repaired == []
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert repair_conversations(spark.createDataFrame([], ROWS)).count() == 0


def test_examples_read_back(spark):
    odd = ["", None, "</turn>", "\n</turn>\n", r"\<turn>", "<turn>\\", "\\\\</turn>\\</turn>", "a\n", "\n", "$1 \\$2 é", "x" * 100_000, "<TURN>"]
    rows = [(1, i, ("user", "assistant", "to\\nol\n", None)[i % 4], text, "") for i, text in enumerate(odd)]
    rows += [(2, None, "assistant", "A", ""), (2, 3, "assistant", "B", ""), (2, 3, "assistant", "B", ""), (None, 0, "user", "Q", "")]
    read = chat_examples(spark.createDataFrame(rows, ROWS)).withColumn("turns", read_turns(F.col("text"))).withColumn("learned", learned_text())
    found = {}
    for r in read.orderBy("example").collect():
        found.setdefault(r.conv_id, []).append(([tuple(t) for t in r.turns], r.learned))
    told = [(role or "", text or "") for _, _, role, text, _ in rows[: len(odd)]]
    ends = [i for i, (role, _) in enumerate(told) if role == "assistant"]
    assert found[1] == [(told[: i + 1], told[i][1]) for i in ends] + [(told, None)]
    assert [x[1] for x in found[2]] == ["A", "B", "B"]
    assert found[None] == [([("user", "Q")], None)]
    assert chat_examples(spark.createDataFrame([], ROWS)).count() == 0
