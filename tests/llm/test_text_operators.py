"""Toxicity, languages, benchmark passages, personal data and shards on rows made up here."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.sql import functions as F

from wardflow.llm import decontamination, language, personal_data, sharding, toxicity
from wardflow.llm.personal_data import find_personal_data


def test_maximal_segments_equal_their_definition():
    rnd = random.Random(1)
    for _ in range(300):
        scores = [rnd.choice([-3, -1, -1, 1, 2]) for _ in range(rnd.randrange(1, 14))]

        def split(a, b, scores=scores):  # the best segment, then those left and right of it
            best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            return split(a, best[3]) + [best[0]] + split(best[4], b)

        assert sorted(s for _, _, s in toxicity.maximal_segments(np.array(scores, float))) == sorted(split(0, len(scores)))


def test_a_word_counts_once_in_each_passage():
    rnd = random.Random(6)
    worth = {"a": 0.3, "b": 0.2, "c": 0.12, "d": 0.4}
    for _ in range(500):
        words = [rnd.choice("abcd......") for _ in range(rnd.randrange(1, 30))]

        def split(a, b, words=words):  # the best segment, then those left and right of it
            def score(i, j):
                once = {w for w in words[i:j] if w in worth}
                return round(sum(worth[w] for w in once) + toxicity.OTHER_WORD * (j - i - len(once)), 9)

            best = max(((score(i, j), -j, i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            return split(a, best[2]) + [best[0]] + split(-best[1], b)

        got = toxicity.passages_of(words, np.array([worth.get(w, toxicity.OTHER_WORD) for w in words]))
        assert all(x[1] <= y[0] for x, y in zip(got, got[1:]))
        assert max((s for _, _, s in got), default=0) == pytest.approx(max(split(0, len(words)), default=0))


def test_passages_of_long_texts_take_near_linear_time():
    def seconds(n: int) -> float:
        words = [f"made-up{i % (n - 1)}" for i in range(n)]  # the last word repeats the first
        start = time.process_time()
        assert len(toxicity.passages_of(words, np.full(n, 2.0))) >= 1
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 8 * seconds(10_000) + 0.5


def test_later_passages_of_the_same_words_are_found():
    # Made-up insults.
    model = toxicity.ToxicityModel({"grumblex$": 3.0, "snarlix$": 3.0, "vexopod$": 3.0}, rate=2.0)
    insults, calm = "grumblex snarlix vexopod", " word" * 300 + " "
    _, passages = model.assess(insults + calm + insults)
    assert [(a, b) for a, b, _ in passages] == [(0, 3), (303, 306)]
    apart = calm.join(insults.split())
    assert model.assess(apart)[1] == []
    score, passages = model.assess(apart + calm + insults)
    assert score > 0.7 and [(a, b) for a, b, _ in passages] == [(903, 906)]
    assert model.assess("grumblex " * 300)[1] == []  # one word over and over is no passage


def prose(rnd, words, n):
    return " ".join(rnd.choice(words) for _ in range(n))


def test_toxic_documents_that_were_not_learnt_from(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choice("abdeimnorst") for _ in range(6)) for _ in range(400)]
    bad = ["grumblex", "snarlix", "vexopod"]  # made-up insults
    rows = []
    for i in range(900):
        text = prose(rnd, words, rnd.randrange(20, 120)).split()
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            text.insert(rnd.randrange(len(text)), rnd.choice(bad) + rnd.choice(["", "s", "ing"]))
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") % 3 != 1)
    got = {r["doc_id"]: r for r in toxicity.assess_documents(docs, model).collect()}
    held = [r for r in rows if r[0] % 3 == 1]
    right = sum((got[i]["toxicity"] >= 0.7) == bool(t) for i, _, t in held)
    assert right >= 0.97 * len(held)
    assert all(got[i]["toxic_passages"] for i, _, t in held if t and got[i]["toxicity"] > 0.9)


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b c")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert all(0 <= r["toxicity"] < 0.1 for r in toxicity.assess_documents(docs, model).collect())


def test_languages_that_were_not_learnt_from(spark):
    rnd = random.Random(3)
    parts = {"aa": "the ing and tion wh er".split(), "bb": "sch ung keit der ö ein".split(), "cc": "que ción ñ los ado mente".split()}
    rows = [(i, "".join(rnd.choice(parts[k]) + rnd.choice(["", " "]) for _ in range(60)), k)
            for i in range(300) for k in [rnd.choice(sorted(parts))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 + 3", "bb"), (902, "the thing", None)],
                                 "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, language.fit(docs, F.col("doc_id") % 4 != 2)).collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[i]["lang_pred"] == k for i, _, k in held) >= 0.98 * len(held)
    assert got[900]["lang_pred"] is None and got[901]["lang_pred"] is None and got[902]["lang_pred"] == "aa"


def test_benchmark_passages_with_edits(spark):
    rnd = random.Random(4)
    words = [f"word{i}" for i in range(500)]
    items = [(k, prose(rnd, words, rnd.randrange(12, 80))) for k in range(30)] + [(90, None), (91, ""), (92, "two words")]
    docs, want = [(500, None), (501, "")], set()
    for i in range(120):
        k, text = rnd.choice(items[:30])
        copy = text.upper().split()
        for _ in range(rnd.randrange(4)):
            copy[rnd.randrange(len(copy))] = f"new{i}"
        docs.append((i, f"{prose(rnd, words, 50)} {' '.join(copy)}! {prose(rnd, words, 50)}"))
    for k, text in items[:30]:  # documents shorter than the item
        part = text.split()
        docs += [(600 + k, " ".join(part[:-1])), (700 + k, " ".join(part[k % 9:])), (800 + k, " ".join([*part[:-3], "new"]))]
    for i, doc in docs[2:]:
        for k, text in items[:30]:
            a = re.findall(r"\w+", doc.lower())
            b = text.split()
            bag = lambda w: Counter(tuple(w[j:j + 5]) for j in range(len(w) - 4))
            if max(decontamination.weighted_similarity(bag(a[j:j + len(b)]), bag(b)) for j in range(max(1, len(a) - len(b) + 1))) >= 0.8:
                want.add((i, k))
    table, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_passages(table, bench).collect()
    got = {(r["doc_id"], r["item_id"]) for r in rows}
    assert got == want and len(want) > 40
    assert {(600 + k, k) for k, _ in items[:30]} <= got
    assert all(r["end_word"] <= len(re.findall(r"\w+", dict(docs)[r["doc_id"]])) for r in rows)
    kept = {r["doc_id"] for r in decontamination.without_benchmark(table, bench).collect()}
    assert kept == {i for i, _ in docs} - {i for i, _ in want}


def test_many_benchmark_items_take_several_passes(spark, monkeypatch):
    rnd = random.Random(7)
    items = [(k, prose(rnd, [f"word{i}" for i in range(300)], 20)) for k in range(12)]
    docs = [(k, f"before {text} after") for k, text in items[:8]] + [(None, "other words"), (50, None), (51, "other words")]
    table, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 4)
    held = []
    broadcast, destroy = type(spark.sparkContext).broadcast, Broadcast.destroy
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, x: held.append(len(x.ids)) or broadcast(self, x))
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *rest: held.append(None) or destroy(self, *rest))
    got = decontamination.benchmark_passages(table, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(k, k) for k in range(8)]
    assert sum(held[::2]) == 12 and held[1::2] == [None] * 3  # one part is held at a time
    kept = decontamination.without_benchmark(table, bench)
    assert kept.columns == table.columns and Counter(map(tuple, kept.collect())) == Counter(docs[8:])


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_spans_equal_a_plain_search():
    rnd = random.Random(5)
    for letters in ("a.@-+ 1", "0123456789 -.+()@a", "1.2@a+ -", "+12 ().-"):
        for _ in range(4000):
            text = "".join(rnd.choice(letters) for _ in range(rnd.randrange(50)))
            found = find_personal_data(text)
            for kind, pattern in PATTERNS.items():
                want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or (
                    max(map(int, m[0].split("."))) <= 255 if kind == "ip" else 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)]
                assert [s[1:] for s in found if s[0] == kind] == want, text


def test_accounts_and_redaction():
    # All numbers, addresses and tokens are made up or published as examples.
    text = "IBAN DE89 3704 0044 0532 0130 00, card 4111 1111 1111 1111, token = \"ab12cd34\", a.b@c.example, http://c.example/x."
    assert personal_data.redact(text) == "IBAN [ACCOUNT], card [CARD], token = \"[ACCOUNT]\", [EMAIL], [URL]."
    assert personal_data.redact("IBAN DE88 3704 0044 0532 0130 00") == "IBAN DE88 3704 0044 0532 0130 00"
    for long in ("0123456789abcdef" * 4, "ab12-cd34_" * 6 + "x"):
        assert personal_data.redact(f"token: {long}, then") == "token: [ACCOUNT], then"
    assert personal_data.redact(None) is None and find_personal_data(None) == []


def test_shards_are_balanced_and_mostly_stay(spark):
    rows = [(i, "é" * (i % 9)) for i in range(3001)] + [(7, None), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    where = {}
    for n in (5, 6):
        got = sharding.shard_rows(docs, n).collect()
        sizes = Counter(r["shard"] for r in got)
        assert len(got) == len(rows) and len(sizes) == n and max(sizes.values()) - min(sizes.values()) <= 1
        assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(k)) for s, k in sizes.items())
        where[n] = {r["doc_id"]: r["shard"] for r in got}
    moved = sum(where[5][i] != where[6][i] for i in range(3001)) / 3001
    assert moved < 0.45  # dealing out by remainder would move five in six


def test_shards_of_an_empty_table(spark):
    assert sharding.shard_rows(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
