"""Importance resampling against a version that holds every text in memory."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from wardflow.llm import resampling

TEXTS = [
    (1, "The same line here.\nAnd one more; twice\n\n  \nthe end"), (2, "The same line here.\nAnd one more; twice"), (3, None), (4, ""),
    (5, "\n\n"), (6, "Ünï-code 漢字 words\r\nline ENDS İstanbul"), (7, "one"), (7, "one"), (None, "no id but some words"), (8, "a b\nc\nd e f"),
    *[(10 + i, f"target like words number {i} and the same line here.\n" * (1 + i % 3)) for i in range(20)],
    (99, "x" * 200_000 + " long " * 5000),
]
TARGET = [("Target words: like these, number 7.",), (None,), ("",), ("the same\nline",)]


def features(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [crc32(w.encode()) % 10000 for w in [*words, *map(" ".join, zip(words, words[1:]))]]


def brute(texts, target, percent, least, seed):
    s = Counter(b for _, t in texts for b in features(t)[1])
    t = Counter(b for (x,) in target for b in features(x)[1])
    n_s, n_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in range(10000)]
    rows = []
    for i, text in texts:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, rows))


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, weight int").repartition(3)
    target = spark.createDataFrame(TARGET, "text string")
    for percent, least, seed in ((25, 3, 7), (100, 1, 1)):
        got = resampling.resample(docs, target, percent, least, seed).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
        assert Counter(map(tuple, got.collect())) == brute(TEXTS, TARGET, percent, least, seed)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, spark.createDataFrame([], "text string")).count() == 0
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(one, spark.createDataFrame([], "text string"), percent=100).first()["rank"] == 1


def test_ranks_are_global(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 AS score").repartition(8)
    got = resampling.ranked(rows, F.desc("score"), F.asc("id")).collect()
    want = sorted(((r["score"], r["id"]) for r in got), key=lambda x: (-x[0], x[1]))
    assert [(r["score"], r["id"]) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 5001))
