"""Document operations against brute force, on small rows made up here."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesledger.llm import line_runs, personal_data, rules
from salesledger.llm.components import components
from salesledger.llm.licenses import NOTICES, PHRASES, scan_licenses
from salesledger.llm.line_runs import drop_repeated_runs
from salesledger.llm.mixing import find_exponent, mix_sources
from salesledger.llm.packing import best_fit, encoder, pack_documents
from salesledger.llm.quality_model import fit_quality_model, score_quality
from salesledger.llm.simhash import fingerprint, links, near_duplicates
from salesledger.llm.texts import staged

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, row long, component_id string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, repeated, non-ASCII and very long texts."""
    rnd = random.Random(5)
    some = ["alpha beta gamma delta", "Straße 😀 café", "x", "1.5 <b>|"]
    made = [None, "", " \n\t ", "one", "one", "ONE", "word " * 30_000]
    made += ["\n".join(" ".join(rnd.choices(some, k=rnd.randint(1, 30))) for _ in range(rnd.randint(1, 9))) for _ in range(40)]
    return dict(enumerate(made + made[-5:]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operations also use."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "x", None) for i, t in texts.items()], SCHEMA)


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(TOKENIZER)
    rows = pack_documents(docs, TOKENIZER, capacity=512, at_once=40).toPandas()
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*own.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]] and pieces.length.sum() == len(ids)
        assert (pieces.length[1:] == 512).all() and (len(ids) > 512 or len(pieces) == 1)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length, strict=True)] == list(pieces.ids_crc32)
    assert set(rows.doc_id) == set(texts)
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == [0, *np.cumsum(held.length)[:-1]] and held.length.sum() <= 512
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 512 + 2


def test_encoder_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    own, encode = Tokenizer.from_file(TOKENIZER), encoder(TOKENIZER)
    for text in ("", "  two  spaces\n\n end ", "it's <|endoftext|> here", "çà 😀 ½ ١٢", "\x00\x7f"):
        assert encode(text) == own.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_bin():
    bins, places, filled = best_fit(np.array([6, 5, 4, 5]), 10)
    assert bins[0] == bins[2] and bins[1] == bins[3] and sorted(filled) == [10, 10] and places[2] == 6


def _components(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(50, 45), (50, 50)]
    found = {r.node: r.root for r in components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long"), "a", "b").collect()}
    assert found == {i: r for i, r in enumerate(_components(51, pairs)) if i != r}


@pytest.mark.parametrize(("bits", "crowded"), [(0, 1000), (1, 1), (3, 1000), (3, 2), (5, 2)])
def test_simhash_links_are_complete(spark, bits, crowded):
    rnd = random.Random(bits)
    prints = {rnd.getrandbits(64) for _ in range(4)}
    prints |= {p ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randint(1, 3))}) for p in prints for _ in range(15)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    found = links(spark.createDataFrame(list(enumerate(signed)), "id long, fp long"), bits, crowded).collect()
    every = sorted(prints)
    expected = {(i, j) for j in range(len(every)) for i in range(j) if (every[i] ^ every[j]).bit_count() <= bits}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_simhash_links_are_found_without_a_broadcast(spark):
    prints = staged(spark.range(100).select("id", F.xxhash64("id").alias("fp")), "simhash")
    plan = links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_get_their_groups_without_a_broadcast(docs):
    plan = near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates(docs, texts):
    prints = [fingerprint((t or "").encode(), 3) & (1 << 64) - 1 for t in texts.values()]
    pairs = [(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, _components(len(prints), pairs), strict=True))}


def test_repeated_runs(spark):
    run = ["a b c d", "e f g", "h i"]
    made = {
        1: ["first", *run, "x"], 2: [*run[:2], "own words"], 3: ["y", *run, "z"], 4: run[1:], 5: ["p q r s t u v w", "", *run, "", "end"],
        6: ["p q r s t u v w"] * 3, 7: [""], 8: run,
    }
    rows = [(i, "\n".join(t), "kept") for i, t in made.items()] + [(9, None, None), (None, "\n".join(run), None)]
    found = {r.doc_id: r.text for r in drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, doc string"), 7).collect()}
    assert found == {
        1: rows[0][1], 2: "own words", 3: "y\nz", 4: rows[3][1], 5: "p q r s t u v w\n\n\nend", 6: "", 7: "", 8: "", 9: None, None: "",
    }


def _without_copies(texts, n):
    """Each text's words that no earlier place holds in a window of ``n`` words."""
    first, kept = {}, []
    for d, text in enumerate(texts):
        words = text.split()
        gone = set()
        for i in range(len(words) - n + 1):
            at = first.setdefault(tuple(words[i : i + n]), (d, i))
            if at[0] < d or i >= at[1] + n:
                gone.update(range(i, i + n))
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


def test_repeated_passages_inside_lines(spark):
    """Copies that start and end anywhere in a line, with other line breaks; all words are made up."""
    rnd = random.Random(8)
    made = lambda n: [str(rnd.randrange(5000)) for _ in range(n)]
    source = made(3000)
    texts = [" ".join(source), "same " * 400]
    for n in [49, 50, 51, *(rnd.randint(40, 130) for _ in range(60))]:
        at = rnd.randrange(2800)
        words = [*made(rnd.randint(0, 60)), *source[at : at + n], *made(rnd.randint(0, 60)), *["same"] * rnd.choice([0, 55])]
        texts.append("".join(w + rnd.choice("      \n") for w in words))
    found = {r.doc_id: r for r in drop_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].text.split() for i in range(len(texts))] == _without_copies(texts, 50)
    assert all((r.removed_lines > 0) == (r.text != texts[i]) for i, r in found.items())
    rows = [(1, "a b c d e f g h"), (2, "x b c d e f g h y"), (3, "v\n b c d\ne f g h w\nz")]
    short = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in short} == {1: (rows[0][1], 0), 2: ("x y", 1), 3: ("v\nw\nz", 2)}


def test_frequent_words_do_not_add_places_to_compare(spark):
    """Every other word of a text is the same one, another in each text; all words are made up."""
    rnd = random.Random(9)
    rows = [(i, " ".join(f"often{i} {rnd.randrange(5000)}" for _ in range(1000))) for i in range(60)]
    found = line_runs._anchors(spark.createDataFrame(rows, "doc_id long, text string"), 50).groupBy("doc").count().collect()
    assert len(found) == 60 and max(r["count"] for r in found) < 2000 / 5


def test_mixing_meets_the_repetition_limit(spark):
    rows = [(i, "w " * (1 + i % 5), "big" if i < 800 else "small" if i < 900 else None) for i in range(910)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=2.5, block_docs=50).toPandas()
    size = {i: 1 + i % 5 for i in range(910)}
    assert set(found.doc_id) == set(size) and (found.tokens == found.doc_id.map(size)).all()
    assert not found.duplicated(["doc_id", "epoch"]).any() and found.position.between(0, 1).all()
    shown = found.groupby(found.source.fillna("none")).tokens.sum()
    own = {"big": 2400, "small": 300, "none": 30}
    exponent = 1 - np.log(2.5) / np.log(2400 / 30)
    for source, tokens in own.items():
        assert 0 <= tokens * (2400 / tokens) ** (1 - exponent) - shown[source] < 6
    first_half = found[found.position < 0.5].groupby("source").tokens.sum()
    assert abs(first_half["small"] / shown["small"] - 0.5) < 0.05


def test_exponent_meets_an_entropy(spark):
    totals = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 10)], "source string, tokens long")
    e = find_exponent(totals, max_repeats=1e9, min_entropy=0.9)
    w = np.array([1000, 100, 10.0]) ** e
    assert abs(-(w / w.sum() * np.log(w / w.sum())).sum() - 0.9) < 1e-4


def test_licenses(spark, docs, texts):
    made = {
        1: "x Under the MIT-License, under the mit license", 2: "Apache License, Version 2.0; CC BY-NC", 3: "under the mit", 4: None,
        5: "Licensed under the GNU General Public License, version 3.",
        6: "Licensed under the GNU Public License, version 3.",
    }
    found = {r[0]: tuple(r[1:7]) for r in scan_licenses(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()}
    assert found == {
        1: (9, 2, 1, 5, "mit", "mit"), 2: (8, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), 3: (3, 0, None, None, "", ""),
        4: (0, 0, None, None, "", ""), 5: (9, 0, None, None, "", "gpl-3"), 6: (8, 0, None, None, "", ""),
    }
    assert scan_licenses(docs).count() == len(texts) and len(PHRASES) == 3


def test_notices_with_a_word_more_or_less(spark):
    """The notices' wording is the licences' own; the changes to it are made up for the test."""
    mit, gpl = (next(text.split() for label, text, _ in NOTICES if label == name and len(text.split()) > 20) for name in ("mit", "gpl-2"))
    made = [("mit", [*mit[:i], "really", *mit[i:]]) for i in range(len(mit) + 1)] + [("mit", mit[:i] + mit[i + 1 :]) for i in range(len(mit))]
    made += [("gpl-2", gpl), ("gpl-2", [*gpl[:8], "also", *gpl[8:]]), ("mit", ["SPDX-License-Identifier: MIT"]), ("cc-by-sa", ["# SPDX-License-Identifier: CC-BY-SA-4.0"])]
    made += [("", ["permission is hereby granted to park here free of charge"]), ("", ["the software and the documentation"])]
    rows = [(i, " ".join(["own", "words", *words, "and", "more"])) for i, (_, words) in enumerate(made)]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(made))] == [label for label, _ in made]


def test_phrases_are_found_wherever_they_stand(spark):
    rnd = random.Random(9)
    parts = sorted({w for _, phrase in PHRASES for w in phrase.split()}) + [phrase for _, phrase in PHRASES] * 2
    texts = [rnd.choice([" ", "-", ", "]).join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(300)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[a-z0-9]+", text)
        places = [(at, label) for at in range(len(words)) for label, p in PHRASES if words[at : at + len(p.split())] == p.split()]
        row = found[i]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))


def _spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, text or "") if ok(m[0]))


def test_personal_data_of_known_form(spark):
    """Random strings of parts; all addresses and numbers are made up for the test."""
    rnd = random.Random(3)
    parts = ["a", "b.c", "@", "x@y.z", "_", "%", "1", "23", "+1 ", "4111 1111 1111 1111", " ", "-", ".", "1.2.3.4", "00012.1.2.3",
             "255.300.1.1", "é", "😀", "+1 (988) 555-2485", "\n", "a@b.c_d@e.f", "000000000000000"]
    made = [(i, "".join(rnd.choices(parts, k=rnd.randint(0, 12)))) for i in range(1500)] + [(-1, None), (-2, "a" * 50_000 + "@")]
    found = {r.doc_id: [tuple(s) for s in r.known] for r in personal_data.find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert found == {i: _spans(t) for i, t in made}


def test_contexts_reveal_personal_data(spark):
    """Numbers of an unknown form behind words that mostly precede phone numbers; all made up for the test."""
    made = [(i, f"please call me +1 (988) 555-24{i:02d} today") for i in range(10)]
    made += [(20, "please call me 988/555/2444 now"), (21, "part no 988/555/2444 now")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert found[20] == [(15, 3, 27)] and found[21] == [] and len(found[1]) == 1


def test_labels_and_keys_reveal_grouped_numbers(spark):
    """Labels at a line start, keys and numbers in groups; all made up for the test."""
    made = [(i, f"Phone: +1 (988) 555-24{i:02d}\nfax:+1 (988) 555-25{i:02d}") for i in range(10)]
    hidden = {20: ("Phone: ", "020 794 60958"), 21: ("x\nphone: ", "(020) 7946 0958"), 22: ("my fax:", "020-7946 0958"),
              23: ("fax:", "02079460958"), 24: ("Phone: ", "988/555/2444")}
    made += [(i, f"{label}{value}, now") for i, (label, value) in hidden.items()] + [(30, "Part: 020 794 60958")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert {i: found[i] for i in hidden} == {i: [(len(a), 3, len(a) + len(b))] for i, (a, b) in hidden.items()}
    assert found[30] == [] and len(found[1]) == 2


def test_found_values_reveal_further_contexts_but_do_not_prove_their_own(spark):
    """Phone numbers among part numbers, and contexts without any number of known form; all made up for the test."""
    made = [f"reach us at +1 (988) 555-24{i:02d} ok" for i in range(9)] + [f"reach us at 988/555/77{i:02d} ok" for i in range(5)]
    made += [f"in emergency dial 988/555/77{i:02d} ok" for i in range(4)] + ["in emergency dial 988/555/9999 ok"]
    made += [f"see order number +1 (988) 555-31{i:02d} ok" for i in range(5)] + [f"see order number 4455-66{i:02d}-x ok" for i in range(15)]
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(table).collect()}
    assert [found[i] for i in range(len(made))] == [1] * 24 + [0] * 15


def test_text_statistics(docs, texts):
    found = {r.doc_id: r for r in rules.text_statistics(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose-like rows labelled good and shouted ones labelled bad."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8)))
    rows = []
    for i in range(600):
        text = " ".join(word() for _ in range(rnd.randint(60, 120)))
        rows.append((i, text.upper() + "!!" if i % 4 == 0 else text, int(i % 4 != 0)))
    all_rows = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return all_rows.select("doc_id", "text"), all_rows.select("doc_id", "quality")


def test_rules_are_right_on_held_out_documents(labelled):
    docs, labels = labelled
    counts = rules.text_statistics(docs)
    learned = rules.learn_rules(counts, labels.where("doc_id % 5 != 0"))
    judged = rules.judge_documents(counts, learned).join(labels, "doc_id").where("doc_id % 5 = 0")
    assert learned and judged.where("kept != (quality = 1)").count() == 0
    assert rules.learn_rules(counts, labels.where("quality = 1")) == []


def test_quality_model_is_right_on_held_out_documents(labelled):
    docs, labels = labelled
    model = fit_quality_model(docs, labels.where("doc_id % 5 != 0"))
    scored = score_quality(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0")
    assert scored.where("predicted != quality").count() <= 0.03 * scored.count()
    assert fit_quality_model(docs, labels.where("quality = 1")) is None


def test_quality_scores_of_odd_texts(docs, texts, labelled):
    model = fit_quality_model(*labelled)
    for m in (model, None):
        scores = [r.score for r in score_quality(docs, m).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_empty_tables(docs, labelled):
    none = docs.limit(0)
    assert pack_documents(none, TOKENIZER).count() == 0
    assert near_duplicates(none).count() == 0
    assert drop_repeated_runs(none).count() == 0
    assert mix_sources(none).count() == 0
    assert scan_licenses(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert score_quality(none, fit_quality_model(none, labelled[1])).count() == 0
    assert rules.judge_documents(rules.text_statistics(none), rules.learn_rules(rules.text_statistics(none), labelled[1])).count() == 0


def test_mixing_stage_keeps_documents_without_an_id(spark):
    from corpus_pipeline import mixed_sources

    made = [(i, f"text {i} of many words", "big") for i in range(40)] + [(None, "no id", "small"), (None, "no id", "small"), (None, None, "small"), (50, "own", "small")]
    found = Counter(tuple(r) for r in mixed_sources(spark, spark.createDataFrame(made, "doc_id long, text string, source string"), "").collect())
    assert set(found) == set(made) and all(found[row] >= n for row, n in Counter(made).items())
    assert found[made[0]] == 1 and found[made[40]] == 4  # the small source is shown up to twice
