"""Benchmark passages in documents, by SimHash over item-sized windows.

For every benchmark item, windows as long as the item slide over a document.  A window's
SimHash, over its weighted word shingles, is compared with those of the items through
several blocks of bits: fingerprints within the radius agree up to a few bits in at least one
block, so looking up all values near each block finds every item within the radius.  What is
found is verified by the exact weighted similarity of the shingles.

Windows that hold no shingle of an item have a similarity of zero with it, so only those
around a shared shingle are fingerprinted.  A document shorter than an item is one window,
which is compared with it directly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import bound_batches
from wardflow.sources.tables import stored

#: Items that one pass over the documents looks for (on average); more items take more passes.
ITEMS_AT_ONCE = 20_000
BLOCKS = 8
_BLOCK_BITS = 8
_words = re.compile(r"\w+").findall
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93],
                "u8")


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over joint weight of two bags of shingles (weighted Jaccard)."""
    shared = sum(min(n, b[k]) for k, n in a.items() if k in b)
    joint = sum(a.values()) + sum(b.values()) - shared
    return shared / joint if joint else 0.0


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype(">u8").view("u1").reshape(-1, 8), axis=1).astype("i4")


def _pack(sums: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Fingerprints whose bits are set in more than half of ``n`` shingles."""
    return np.packbits(2 * sums > np.asarray(n)[..., None], axis=-1).view(">u8")[..., 0].astype("u8")


class ItemIndex:
    """Finds benchmark items in texts; holds ``items`` as (id, text) pairs.

    Items with fewer words than a shingle match nothing: such a few words stand in any text.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, least: float, radius: int):
        self.width, self.least, self.radius = shingle_words, least, radius
        words = [(i, _words((t or "").lower())) for i, t in items]
        words = [(i, w) for i, w in words if len(w) >= shingle_words]
        self.numbers = {w: n + 1 for n, w in enumerate(sorted({w for _, ws in words for w in ws}))}
        self.ids = [i for i, _ in words]
        codes = [np.array([self.numbers[w] for w in ws], "u8") for _, ws in words]
        self.sizes = np.array([len(c) for c in codes], "i8")
        self.hashes = [self._shingles(c, min(self.width, len(c))) for c in codes]
        self.bags = [Counter(h.tolist()) for h in self.hashes]
        self.prints = np.array([_pack(_bits(h).sum(0)[None], len(h))[0] for h in self.hashes], "u8")
        owners: dict[int, list[tuple[int, int]]] = {}
        for k, h in enumerate(self.hashes):
            for offset, x in enumerate(h.tolist()):
                owners.setdefault(x, []).append((k, offset))
        self.owners = owners
        self.known = np.array(sorted(owners), "u8")
        self.widths = sorted({min(self.width, int(n)) for n in self.sizes})
        # Block values up to radius // BLOCKS bits away, so that no fingerprint within the radius is missed.
        flips = [sum(1 << b for b in bits) for r in range(radius // BLOCKS + 1) for bits in combinations(range(_BLOCK_BITS), r)]
        self.blocks: list[dict[int, set[int]]] = [{} for _ in range(BLOCKS)]
        for k, fingerprint in enumerate(self.prints.tolist()):
            for j, block in enumerate(self.blocks):
                value = fingerprint >> _BLOCK_BITS * j & 255
                for flip in flips:
                    block.setdefault(value ^ flip, set()).add(k)

    @staticmethod
    def _shingles(codes: np.ndarray, width: int) -> np.ndarray:
        n = len(codes) - width + 1
        if n <= 0:
            return np.zeros(0, "u8")
        out = np.full(n, width, "u8")
        for i in range(width):
            out = (out ^ (codes[i:i + n] + np.uint64(1)) * _MIX[i % len(_MIX)]) * _MIX[(i + 1) % len(_MIX)]
            out ^= out >> np.uint64(29)
        return out

    def _within(self, fingerprint: int) -> set[int]:
        """Items whose fingerprint is within the radius."""
        near = set().union(*[b.get(fingerprint >> _BLOCK_BITS * j & 255, ()) for j, b in enumerate(self.blocks)])
        return {k for k in near if (fingerprint ^ int(self.prints[k])).bit_count() <= self.radius}

    def find(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """Passages as (item id, first word, end word, similarity), the best window of each overlapping run."""
        words = _words((text or "").lower())
        codes = np.fromiter((self.numbers.get(w, 0) for w in words), "u8", len(words))
        found: dict[int, list[tuple[float, int]]] = {}
        for width in self.widths:
            if len(codes) < width:
                continue
            strange = np.concatenate([[0], np.cumsum(codes == 0)])
            at = np.flatnonzero(strange[width:] == strange[:-width])  # all words known to the benchmark
            if not len(at):
                continue
            hashes = self._shingles(codes, width)
            place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
            hits = at[self.known[place] == hashes[at]]
            if len(hits):
                self._windows(words, hashes, hits, width, found)
        out = []
        for k, windows in found.items():
            size, best = int(self.sizes[k]), None
            for similarity, start in sorted(windows, key=lambda x: x[1]):
                if best and start >= best[1] + size:
                    out.append((self.ids[k], best[1], best[1] + size, best[0]))
                    best = None
                if best is None or similarity > best[0]:
                    best = (similarity, start)
            out.append((self.ids[k], best[1], min(best[1] + size, len(words)), best[0]))
        return sorted(out, key=lambda x: (x[1], x[0]))

    def _told_apart(self, words: list[str], hashes: np.ndarray, low: int, high: int, width: int) -> np.ndarray:
        """Shingles ``low`` to ``high``; those with words that the benchmark lacks get hashes of their own, to weigh like any other."""
        own = hashes[low:high].copy()
        for i in range(len(own)):
            if any(w not in self.numbers for w in words[low + i:low + i + width]):
                own[i] = xxhash.xxh64_intdigest(" ".join(words[low + i:low + i + width]))
        return own

    def _windows(self, words: list[str], hashes: np.ndarray, hits: np.ndarray, width: int, found: dict) -> None:
        starts: dict[int, set[int]] = {}
        longer: set[int] = set()  # items with more shingles than the document, but not too many to be similar
        for at in hits.tolist():
            for k, offset in self.owners[int(hashes[at])]:
                count = len(self.hashes[k])
                if min(self.width, int(self.sizes[k])) != width:
                    continue
                if count <= len(hashes):
                    starts.setdefault(count, set()).add(min(max(0, at - offset), len(hashes) - count))
                elif len(hashes) / count >= self.least:
                    longer.add(k)
        if longer:
            bag = Counter(self._told_apart(words, hashes, 0, len(hashes), width).tolist())
            for k in longer:
                similarity = weighted_similarity(bag, self.bags[k])
                if similarity >= self.least:
                    found.setdefault(k, []).append((similarity, 0))
        for count, places in starts.items():
            # An edit before the shared shingle shifts the window by the words put in or left out.
            slack = int(count * (1 - self.least)) + 1
            wide = sorted({q for p in places for q in range(max(0, p - slack), min(len(hashes) - count, p + slack) + 1)})
            for run in np.split(np.array(wide, "i8"), np.flatnonzero(np.diff(wide) > count) + 1):
                if not len(run):
                    continue
                low, high = int(run[0]), int(run[-1]) + count
                own = self._told_apart(words, hashes, low, high, width)
                sums = np.concatenate([np.zeros((1, 64), "i4"), np.cumsum(_bits(own), axis=0)])
                prints = _pack(sums[run - low + count] - sums[run - low], count)
                for start, fingerprint in zip(run.tolist(), prints.tolist(), strict=True):
                    for k in self._within(fingerprint):
                        if len(self.hashes[k]) == count:
                            bag = Counter(own[start - low:start - low + count].tolist())
                            similarity = weighted_similarity(bag, self.bags[k])
                            if similarity >= self.least:
                                found.setdefault(k, []).append((similarity, start))


def _parts(items: DataFrame) -> list[DataFrame]:
    """The items in parts of a bounded size."""
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) for part in range(parts)]


def _in_passes(parts: list[DataFrame], settings: tuple[int, float, int], search: Callable[[Broadcast], DataFrame]) -> DataFrame:
    """What ``search`` finds with an index of each part of the items, all together.

    If there are several parts, each one's result is written and its index given up before the next part is
    loaded, so neither the driver nor a task ever holds more than one.
    """
    spark, out = parts[0].sparkSession, []
    bound_batches(spark)
    for part in parts:
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.select("item_id", "text").collect()], *settings))
        found = search(index)
        if len(parts) > 1:
            found = stored(found, "benchmark_passages")
            index.destroy()
        out.append(found)
    return reduce(DataFrame.unionByName, out)


def short_items(items: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The ``items`` that are too short to be looked for, those without a text included."""

    @F.pandas_udf("int")
    def n_words(texts: pd.Series) -> pd.Series:
        return pd.Series([len(_words((t or "").lower())) for t in texts], dtype="int32")

    return items.where(n_words("text") < shingle_words)


def benchmark_passages(docs: DataFrame, items: DataFrame, shingle_words: int = 5, least: float = 0.8,
                       radius: int = 23) -> DataFrame:
    """Passages of ``docs`` that repeat an item: doc_id, item_id, first_word, end_word, similarity.

    ``items`` has ``item_id`` and ``text``; those of fewer than ``shingle_words`` words aren't looked for (see ``short_items``).  A passage is a window as long as the item,
    or a whole document shorter than it, whose weighted similarity over ``shingle_words`` words is at least ``least``; case and
    punctuation don't count.  NULL, empty and wordless texts match nothing.  Documents
    are read whole and not shuffled, once for each ``ITEMS_AT_ONCE`` items.
    """
    kind = items.schema["item_id"].dataType.simpleString()

    def passages(index: Broadcast) -> DataFrame:
        @F.pandas_udf(f"array<struct<item_id:{kind}, first_word:int, end_word:int, similarity:double>>")
        def search(texts: pd.Series) -> pd.Series:
            names = ("item_id", "first_word", "end_word", "similarity")
            return pd.Series([[dict(zip(names, hit)) for hit in index.value.find(t)] for t in texts], dtype=object)

        return docs.select("doc_id", F.explode(search("text")).alias("hit")).select("doc_id", "hit.*")

    return _in_passes(_parts(items), (shingle_words, least, radius), passages)


def without_benchmark(docs: DataFrame, items: DataFrame, shingle_words: int = 5, least: float = 0.8,
                      radius: int = 23) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``items``, as ``benchmark_passages`` finds them."""
    parts = _parts(items)

    def searched(index: Broadcast) -> DataFrame:
        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([not index.value.find(t) for t in texts], dtype=bool)

        return docs.where(clean("text")) if len(parts) == 1 else docs.where(~clean("text")).select("text")

    found = _in_passes(parts, (shingle_words, least, radius), searched)
    # Several passes write only the texts to leave out, not all documents each time.
    return found if len(parts) == 1 else docs.join(found, "text", "left_anti").select(*docs.columns)
