"""Toxic passages by maximum-scoring segment search over token log-odds.

**Scores of words.**  A word's score is the log-odds of its occurrence in toxic against
clean documents, smoothed by a Dirichlet prior that follows the overall frequencies,
less one standard error.  Inflected and made-up forms share a stem, so the same is worked out for
prefixes, and a word takes the best score of its own prefixes, down to one that clean texts use.  Any other word counts slightly
against a passage.

**Passages.**  One linear scan finds all maximal-scoring segments of a text.  Within a passage a
word counts once, or one said over and over would make a passage; in the next passage it counts again.

**Calibration.**  By extreme-value theory a clean text of n words has a segment of score S or
more with probability 1 - exp(-K n exp(-lambda S)).  Lambda follows from the scores of words in
clean documents that the log-odds haven't seen, K from how many segments these hold.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import bound_batches

#: Labelled documents of either class that the log-odds and the calibration are fitted on at most (on average).
TRAINING_DOCUMENTS = 20_000
PREFIXES = (4, 5, 6, 8)
PRIOR_WEIGHT = 0.02
OTHER_WORD = -0.05
#: Stems below this score are as good as any other word.
LEAST_SCORE = 1.5
#: A passage this unlikely in a clean text has a score of one half.
SIGNIFICANCE = 0.01

_words = re.compile(r"\w+").findall


def words_of(text: str | None) -> list[str]:
    return _words((text or "").lower())


def _stems(word: str) -> list[str]:
    """What a word is looked up by: itself, marked as whole, and its prefixes, longest first."""
    return [word + "$", *[word[:n] for n in reversed(PREFIXES) if len(word) >= n]]


class _WordScores(dict):
    """Scores of words, worked out from their stems when first asked for; forgets all at a quarter of a million."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self._stems = stems

    def __missing__(self, word: str) -> float:
        if len(self) > 250_000:
            self.clear()
        best = OTHER_WORD
        for stem in _stems(word):
            score = self._stems.get(stem)
            if score is not None:
                best = max(best, score)
                if score < 0:  # clean texts use this stem, whatever shorter ones say
                    break
        self[word] = best
        return best


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), by Ruzzo and Tompa's linear-time scan."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    held: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = i, i + 1, total[i], total[i + 1]
        while True:
            j = len(held) - 1
            while j >= 0 and held[j][2] >= before:
                j -= 1
            if j < 0 or held[j][3] >= after:
                break
            start, before = held[j][0], held[j][2]
            del held[j:]
        held.append((start, end, before, after))
    return [(a, b, float(y - x)) for a, b, x, y in held]


def passages_of(words: list[str], scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) in which a word's repeats score as any other word.

    The best segment comes first, then the best ones left and right of it, and so on.  All of them
    lie within the maximal segments of the plain scores.
    """
    out = []
    for start, end, score in maximal_segments(scores):
        hits = (np.flatnonzero(scores[start:end] > 0) + start).tolist()
        if len({words[i] for i in hits}) == len(hits):
            out.append((start, end, score))
        else:
            out += _counting_once(hits, [words[i] for i in hits], scores[hits].tolist())
    return out


class _BestStart:
    """A growing row of numbers, and from which place on they add up to the most.

    A tree of partial sums, so a change takes time with the logarithm of the row's length.  The number at the start may count
    differently from the same one further on.
    """

    def __init__(self):
        self._levels: list[list[tuple[float, float, int]]] = [[]]  # each node: its sum, its best sum up to its end, and where that starts

    def put(self, place: int, number: float, at_start: float) -> tuple[float, int]:
        """Set or append a number; return the best sum up to the row's end and its start, the last one of several."""
        node = (number, at_start, place)
        for depth, level in enumerate(self._levels):
            if place < len(level):
                level[place] = node
            else:
                level.append(node)
            if len(level) == 1:
                break
            if depth + 1 == len(self._levels):
                self._levels.append([])
            place >>= 1
            node = level[2 * place]
            if 2 * place + 1 < len(level):
                total, best, start = level[2 * place + 1]
                node = (node[0] + total, best, start) if best >= node[1] + total else (node[0] + total, node[1] + total, node[2])
        return node[1], node[2]


def _counting_once(at: list[int], words: list[str], scores: list[float]) -> list[tuple[int, int, float]]:
    """``passages_of`` for the toxic words of one segment, which stand at ``at``."""
    best, first = np.zeros(len(at)), [-1] * len(at)  # for each last word: the best score, and the first word of that segment

    def scan(low: int, high: int) -> None:
        """Fill in the best segments that start at ``low`` or later."""
        latest: dict[str, int] = {}  # only a word's latest place counts
        ends = _BestStart()
        for k in range(low, high):
            if first[k] >= low:  # this one and all later ones stay as they are
                return
            step = OTHER_WORD * (at[k] - at[k - 1]) if k > low else 0.0
            if words[k] in latest:
                before = latest[words[k]]
                ends.put(before - low, OTHER_WORD * (at[before] - at[before - 1]) if before > low else 0.0, 0.0)
            latest[words[k]] = k
            gain = scores[k] - OTHER_WORD
            score, start = ends.put(k - low, gain + step, gain)
            best[k], first[k] = round(score + OTHER_WORD, 9), low + start  # equal scores stay equal, and the first one counts

    scan(0, len(at))
    out, left = [], [(0, len(at))]
    while left:
        low, high = left.pop()
        if low < high:
            k = low + int(best[low:high].argmax())
            out.append((at[first[k]], at[k] + 1, float(best[k])))
            left.append((low, first[k]))
            scan(k + 1, high)
            left.append((k + 1, high))
    return sorted(out)


@dataclass
class ToxicityModel:
    """Stem scores and the two parameters of the extreme-value law."""

    stems: dict[str, float]
    rate: float = 1.0
    size: float = 1.0
    _scores: _WordScores | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"stems": self.stems, "rate": self.rate, "size": self.size, "_scores": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's score, wherever it stands."""
        if self._scores is None:
            self._scores = _WordScores(self.stems)
        return np.fromiter(map(self._scores.__getitem__, words), "f8", len(words))

    def chance(self, score: float, n_words: int) -> float:
        """How likely a clean text of this length has a passage that scores as much."""
        return -math.expm1(-self.size * n_words * math.exp(-self.rate * score))

    def assess(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's score from 0 to 1 and its significant passages as (first word, end, score)."""
        words = words_of(text)
        segments = passages_of(words, self.word_scores(words)) if words else []
        if not segments:
            # Nothing speaks for toxicity; shorter texts have had fewer chances to say so.
            return SIGNIFICANCE / (SIGNIFICANCE + 1) / (1 + math.log1p(len(words))) ** 0.1, []
        chance = self.chance(max(s for _, _, s in segments), len(words))
        passages = [s for s in segments if self.chance(s[2], len(words)) <= SIGNIFICANCE]
        return SIGNIFICANCE / (SIGNIFICANCE + chance), passages


def _shape(text: str) -> int:
    """The smallest hash of three words in a row: the same for most near copies of a text."""
    words = words_of(text)
    return min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)


def training_rows(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Labelled texts to learn from: a bounded sample of each class, near copies once.

    Ids are drawn first; only they are sent to the texts, which stay where they are.
    """
    known = docs.where(learn_from).where("text IS NOT NULL").select("doc_id", "text")
    labelled = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").join(known.select("doc_id"), "doc_id", "left_semi")
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, TRAINING_DOCUMENTS / max(1, counts.get(1, 0)))).otherwise(
        min(1.0, TRAINING_DOCUMENTS / max(1, counts.get(0, 0))))
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("long")
    def shape(texts: pd.Series) -> pd.Series:
        return texts.map(_shape).astype("int64")

    return (known.join(F.broadcast(drawn), "doc_id").withColumn("shape", shape("text")).groupBy("shape", "toxic")
            .agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("row")).select("row.doc_id", "row.text", "toxic")
            .withColumn("calibrates", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)) == 0))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column) -> ToxicityModel:
    """Learn stem scores and calibrate them.

    Only stems with a positive score come to the driver; the bounded sample bounds
    their number.  Without labels of both classes no word has a positive score.
    """
    bound_batches(docs.sparkSession)
    rows = training_rows(docs, labels, learn_from).persist()
    n = {(r["toxic"], r["calibrates"]): r["count"] for r in rows.groupBy("toxic", "calibrates").count().collect()}
    toxic, clean = n.get((1, False), 0), n.get((0, False), 0)
    if not toxic or not clean:
        rows.unpersist()
        return ToxicityModel({})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("toxic")["text"]:
                found = Counter(s for text in texts for s in {s for w in {*words_of(text)} for s in _stems(w)})
                yield pd.DataFrame({"stem": list(found), "toxic": int(label), "n": list(found.values())})

    in_toxic, in_clean = (F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)) for k in (1, 0))
    # The prior adds PRIOR_WEIGHT of the sample, with the stem as frequent as in all of it.
    prior = (F.col("t") + F.col("c")) * PRIOR_WEIGHT + 0.05
    log_odds = (F.log((F.col("t") + prior) / (F.lit(toxic * (1 + PRIOR_WEIGHT)) + 1 - F.col("t")))
                - F.log((F.col("c") + prior) / (F.lit(clean * (1 + PRIOR_WEIGHT)) + 1 - F.col("c"))))
    error = F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior))
    counts = (rows.where("NOT calibrates").select("text", "toxic").mapInPandas(count, "stem string, toxic int, n long")
              .groupBy("stem").agg(in_toxic.alias("t"), in_clean.alias("c")).where("t >= 3 OR c >= 3")
              .select("stem", (log_odds - error).alias("score"), log_odds.alias("log_odds"), "t", "c").persist())
    toxic_stems = counts.where((F.col("t") >= 3) & (F.col("score") > LEAST_SCORE)).select("stem", "score")
    # Longer stems that clean texts use keep a toxic stem from speaking for all that begins like it.
    start = F.substring("stem", 1, PREFIXES[0])
    exceptions = (counts.where("c >= 3 AND log_odds < 0").join(toxic_stems.select(start.alias("start")).distinct(), start == F.col("start"))
                  .select("stem", F.lit(OTHER_WORD).alias("score")))
    model = ToxicityModel({r["stem"]: float(r["score"]) for r in toxic_stems.unionByName(exceptions).collect()})
    counts.unpersist()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text)
                scores = model.word_scores(words)
                hits = scores[scores > 0]
                yield pd.DataFrame({"score": np.round(hits, 1), "kind": "word"})
                yield pd.DataFrame({"score": [0.0], "kind": "length", "n": [len(words)]})
                yield pd.DataFrame({"score": [round(s, 1) for _, _, s in passages_of(words, scores)], "kind": "segment"})

    def measured(batches):
        for frame in measure(batches):
            yield frame.assign(n=frame["n"] if "n" in frame else 1)[["kind", "score", "n"]]

    seen = (rows.where("calibrates AND toxic = 0").select("text").mapInPandas(measured, "kind string, score double, n long")
            .groupBy("kind", "score").agg(F.sum("n").alias("n")).collect())
    rows.unpersist()
    length = max(1, sum(r["n"] for r in seen if r["kind"] == "length"))
    # One hit of a middling score is taken as seen, or a clean sample would claim that none can occur.
    middle = float(np.median([x for x in model.stems.values() if x > 0] or [1.0]))
    hits = [(r["score"], r["n"]) for r in seen if r["kind"] == "word"] + [(middle, 1)]
    segments = [(r["score"], r["n"]) for r in seen if r["kind"] == "segment"] + [(middle, 1)]
    scores, shares = np.array([s for s, _ in hits]), np.array([k for _, k in hits]) / length
    low, high = 1e-6, 50.0
    while high - low > 1e-6:
        rate = (low + high) / 2
        grown = (1 - shares.sum()) * math.exp(rate * OTHER_WORD) + (shares * np.exp(np.minimum(rate * scores, 500))).sum()
        low, high = (rate, high) if grown < 1 else (low, rate)
    model.rate = low
    model.size = sum(k for _, k in segments) / (length * sum(k * math.exp(-low * s) for s, k in segments) / sum(
        k for _, k in segments))
    return model


def assess_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``: first word, end word and score of each.

    NULL and empty texts have a score near zero and no passages.  Columns of these names
    in ``docs`` are replaced.  Nothing is shuffled; a task holds one batch of texts.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("toxicity double, toxic_passages array<struct<first:int, end:int, score:double>>")
    def assess(texts: pd.Series) -> pd.DataFrame:
        found = [sent.value.assess(t) for t in texts]
        return pd.DataFrame({"toxicity": [s for s, _ in found], "toxic_passages": [
            [{"first": a, "end": b, "score": s} for a, b, s in passages] for _, passages in found]})

    return (docs.drop("toxicity", "toxic_passages").withColumn("_assessed", assess("text"))
            .select("*", "_assessed.*").drop("_assessed"))
