"""Language identification by nearest centroid over normalised TF-IDF n-grams.

A text becomes a vector of hashed character n-grams, of one to three characters with
word edges, weighted by TF-IDF and scaled to length one.  Each language has several
centroids, found by clustering its training texts, since one language can look
different by topic or register.  A text belongs to the language of the centroid with the
greatest cosine; one farther from it than nearly all of that centroid's own training texts
is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts of each language that centroids are fitted on at most (on average).
TEXTS_PER_LANGUAGE = 600
CENTROIDS = 4
BUCKETS = 1 << 13
#: Share of a centroid's own texts that its radius covers.
COVERED = 0.995
#: Share of a language's texts that a cluster needs to count.
LEAST_SHARE = 0.05
_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, bool]:
    """Hashed counts of a whole text's n-grams, and whether it has letters.  What isn't a letter parts words."""
    counts, any_letter = np.zeros(BUCKETS, "f4"), False
    lower = (text or "").lower()
    for i in range(0, len(lower), _AT_ONCE):
        codes = np.frombuffer(lower[i:i + _AT_ONCE].encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[codes]
        if not letter.any():
            continue
        any_letter = True
        c = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype("u4")
        inner = c[1:] != 0
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        threes = pairs[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
        for h, keep in ((c * np.uint32(0x165667B1), c != 0), (pairs, inner | (c[:-1] != 0)), (threes, c[1:-1] != 0)):
            counts += np.bincount((h[keep] ^ h[keep] >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(19), minlength=BUCKETS)
    return counts, any_letter


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    length = np.sqrt((weights * weights).sum(-1, keepdims=True))
    return weights / np.where(length > 0, length, 1)


def clustered(vectors: np.ndarray, k: int, passes: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine that each one's radius allows."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(passes):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[own == i].sum(0) if (own == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.sqrt((sums * sums).sum(1, keepdims=True)), 1e-12)
    # A cluster of a few odd texts says nothing about the language.
    sizes = np.bincount((vectors @ centroids.T).argmax(1), minlength=len(centroids))
    centroids = centroids[sizes >= min(sizes.max(), LEAST_SHARE * len(vectors))]
    cosine = vectors @ centroids.T
    own = cosine.argmax(1)
    least = [np.quantile(cosine[own == i, i], 1 - COVERED) if (own == i).any() else 1.0 for i in range(len(centroids))]
    return centroids.astype("f4"), np.array(least, "f4")


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    least: np.ndarray

    def identify(self, texts: list[str | None]) -> list[tuple[str | None, float, bool]]:
        """Language, cosine with its nearest centroid and whether that is too far; None for texts without letters."""
        out: list[tuple[str | None, float, bool]] = []
        for text in texts:
            counts, any_letter = ngram_counts(text)
            if not any_letter or not self.languages:
                out.append((None, 0.0, True))
                continue
            cosine = self.centroids @ _weighted(counts, self.idf)
            best = int(cosine.argmax())
            out.append((self.languages[best], float(np.clip(cosine[best], 0, 1)), bool(cosine[best] < self.least[best])))
        return out


def fit(docs: DataFrame, learn_from: Column) -> LanguageModel:
    """Fit centroids on the texts of ``learn_from`` with a ``lang``.

    Each language is sampled to a bounded number of texts; one task clusters one
    language's sample.  Only centroids and summed document frequencies come to the driver.
    """
    known = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], np.zeros(BUCKETS, "f4"), np.zeros((0, BUCKETS), "f4"), np.zeros(0, "f4"))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, TEXTS_PER_LANGUAGE / r["count"]))])
    drawn = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000
    sample = known.where(drawn).select("lang", "text").persist()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, seen = 0, np.zeros(BUCKETS, "i8")
        for batch in batches:
            for text in batch["text"]:
                seen += ngram_counts(text)[0] > 0
                n += 1
        yield pd.DataFrame({"n": [n], "seen": [seen]})

    total = sample.select("text").mapInPandas(spread, "n long, seen array<long>")
    found = (total.select("n", F.posexplode("seen")).groupBy("pos").agg(F.sum("col").alias("seen"), F.sum("n").alias("n"))
             .orderBy("pos").collect())
    idf = np.log((1 + np.array([r["n"] for r in found])) / (1 + np.array([r["seen"] for r in found]))).astype("f4") + 0.1

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        counts = [ngram_counts(t) for t in sorted(group["text"])]
        vectors = [_weighted(c, idf) for c, any_letter in counts if any_letter]
        if not vectors:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids, least = clustered(np.array(vectors), CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.tobytes() for c in centroids], "least": least})

    rows = (sample.groupBy("lang").applyInPandas(centre, "lang string, centroid binary, least float")
            .orderBy("lang", "centroid").collect())
    sample.unpersist()
    return LanguageModel([r["lang"] for r in rows], idf, np.array([np.frombuffer(r["centroid"], "f4") for r in rows]).reshape(
        -1, BUCKETS), np.array([r["least"] for r in rows], "f4"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (cosine) and ``lang_rejected``.

    Whole texts count.  NULL texts and those without letters get NULL, 0 and true.  Columns
    of these names in ``docs`` are replaced.  Nothing is shuffled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids for each language

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(sent.value.identify(texts.tolist()), columns=["lang_pred", "lang_score", "lang_rejected"])

    return (docs.drop("lang_pred", "lang_score", "lang_rejected").withColumn("_identified", identify("text"))
            .select("*", "_identified.*").drop("_identified"))
