"""Secrets by rule against plain regular expressions, and learned formats on held-out values.

All credentials here are made up for the tests.
"""

import random
import re
import string

from pyspark.sql import functions as F

from wardflow.llm import credentials as C

PIECES = ["token", "Token", "SECRET", "api_key", "apikey", "passwd", "password", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH", "0123", "abcdef",
          "deadbeef", ".", "\n", "x", "ſecret", "toKen", "漢", "-", "_"]


def by_rule(text):
    """The three rules as stated, each match kept or dropped as a whole."""
    key = "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    found = []
    for kind, pattern, group, least in (("assign", rf"""({key})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                                        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
        found += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], C.KINDS.index(s[0])))


def test_rules_equal_plain_patterns():
    rnd, model = random.Random(3), C.CredentialModel({})
    texts = ["".join(rnd.choices(PIECES, k=rnd.randrange(40))) for _ in range(5000)]
    assert sum(len(by_rule(t)) for t in texts) > 500
    for text in texts:
        assert model.find(text) == by_rule(text)


def make_key(rnd):
    return "tk_" + "".join(rnd.choices(string.ascii_letters + string.digits, k=24))


def test_learned_format_finds_held_out_values_only():
    rnd = random.Random(4)
    words = ["".join(rnd.choices("eeaatnrishdlu", k=rnd.randrange(4, 12))) for _ in range(1000)]
    model = C.CredentialModel({"assign": C.learn([make_key(rnd) for _ in range(300)])}, C.learn([*words, *map(str, range(1990, 2030))]))
    fresh = [make_key(rnd) for _ in range(200)]
    found = [model.find(f"see {key}, there") for key in fresh]
    assert sum(f == [("format", 4, 31)] for f in found) >= 190
    for text in ("a-long-hyphenated-word-from-2024", "internationalisation2", "https://example.com/path/2024/index", "2024-01-01T00:00:00", "x" * 5000):
        assert model.find(text) == []


def test_merging_keeps_every_learned_value_possible():
    rnd = random.Random(5)
    values = [make_key(rnd) for _ in range(50)] + ["aaaaaa", "a"]
    model = C.learn(values)
    assert all(model.log_likelihood(v) > float("-inf") for v in values)
    assert model.log_likelihood("++") == float("-inf")


def test_fit_and_find_on_tables(spark):
    rnd = random.Random(6)
    rows = [(i, f"ordinary words stand here {i}, token = {make_key(rnd)} and then some more words follow it here", "x") for i in range(100)]
    loose = make_key(rnd)
    rows += [(None, None, "x"), (7, "", "x"), (8, f"left here: {loose}", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = docs.select("text", C.secrets(F.col("text"), C.fit(docs)).alias("found")).collect()
    kinds = {r["text"]: [s["kind"] for s in r["found"]] for r in got}
    assert kinds[None] == kinds[""] == [] and kinds[f"left here: {loose}"] == ["format"]
    assert all(k == ["assign"] for t, k in kinds.items() if t and t.startswith("ordinary"))
    empty = docs.limit(0)
    assert empty.select(C.secrets(F.col("text"), C.fit(empty))).count() == 0
