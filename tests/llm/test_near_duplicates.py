"""Near duplicates against comparisons of all pairs, on rows made up here."""

import random

import numpy as np
import xxhash

from wardflow.llm import components, embedding_join, simhash


def reachable(nodes, links):
    """The smallest node that each node reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= (least[a], least[b]) != (m, m)
            least[a] = least[b] = m
    return least


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = reachable({x for link in links for x in link}, links)
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


def test_components_of_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def by_hand(text, width):
    words = [w for w in "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rnd = random.Random(5)
    words = [f"w{i}É" for i in range(300)]
    texts = [None, "", " ", "One", "one", "two words"]
    for _ in range(12):
        base = [rnd.choice(words) for _ in range(150)]
        for _ in range(12):  # near copies: one word changed
            copy = list(base)
            copy[rnd.randrange(150)] = rnd.choice(words)
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: by_hand(t, 4) for i, t in enumerate(texts)}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    want = reachable(prints, links)
    assert len(got) == len(texts)
    assert {i: r["fp"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == want


def test_simhash_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for _ in range(8):
            centre = rng.normal(size=12)
            rows += [((centre + rng.normal(size=12) * s).tolist(), label) for s in (0, 0, .02, .05, .08, .1, .2)]
    rows += [([49.0, 7.0, 7.0, 1.0] + [0.0] * 8, 0), ([1.0] + [0.0] * 11, 0)]  # a cosine of exactly 0.98
    rows += [(rows[0][0], None), (None, 0), ([0.0] * 12, 0), ([float("nan")] * 12, 0), ([None] * 12, 0), ([], 0), ([1.0, 2.0], 0)]
    table = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    usable = {i: (np.array(v), k) for i, (v, k) in enumerate(rows) if i < len(rows) - 7}
    links = [(i, j) for i, (v, k) in usable.items() for j, (w, m) in usable.items() if i < j and k == m
             and v @ w / (np.sqrt(v @ v) * np.sqrt(w @ w)) >= 0.98]
    component = reachable(range(len(rows)), links)
    got = embedding_join.near_vectors(table, 0.98).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in got) == [
        (i, sum(i in link for link in links), component[i], component[i] == i) for i in range(len(rows))]
