"""Importance resampling: draws the documents that look most like a target corpus.

A text's features are its words and pairs of neighbouring words, hashed into buckets.  A bucket's
gain is the log of how much more of the target than of the corpus falls into it; a
document's weight is the mean gain of its features.  Documents are drawn without replacement by the
greatest weights after Gumbel noise, which depends on the seed and the document's id alone.

**Segments.**  Line breaks cut texts into lines, and lines repeat: headers, licences, whole copies.
Each distinct line of the corpus is turned into features once and counted as often as it occurs.
The pairs that reach across a line break are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.batches import bound_batches
from wardflow.sources.tables import run_dir

BUCKETS = 10_000

#: A-Z in lower case; every other ASCII character but digits and a-z parts words; a line break stays.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b == 10 or 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def folded_lines(text: str | None) -> list[bytes]:
    """The lines of a text, with words in lower case and nothing but spaces between them."""
    return (text or "").encode().translate(_FOLD).split(b"\n")


def line_features(lines: Iterable[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the features within each of ``lines``, one line's after the other, and their number for each line."""
    found: list[int] = []
    sizes = []
    for line in lines:
        words = line.split()
        singles = list(map(crc32, words))
        found += singles
        # A checksum can be carried on, so a pair's follows from that of its first word.
        found += map(crc32, words[1:], map(crc32, repeat(b" "), singles))
        sizes.append(max(0, 2 * len(words) - 1))
    return np.array(found, "i8") % buckets, np.array(sizes, "i8")


def crossing_features(lines: Iterable[bytes], buckets: int = BUCKETS) -> list[int]:
    """The buckets of the pairs of words with one or more line breaks between them."""
    out, last = [], None
    for line in lines:
        first = line.split(None, 1)
        if first:
            if last is not None:
                out.append(crc32(first[0], crc32(b" ", crc32(last))) % buckets)
            last = line.rsplit(None, 1)[-1]
    return out


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.

    Lines are grouped first, partly before the shuffle, so a line that a third of all rows hold is
    a few rows there.  The driver gets one number for each bucket.
    """
    bound_batches(texts.sparkSession)

    def total(counted: np.ndarray) -> pd.DataFrame:
        held = np.flatnonzero(counted)
        return pd.DataFrame({"bucket": held, "n": counted[held]})

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted = np.zeros(buckets, "i8")
        for batch in batches:
            found, sizes = line_features((folded_lines(line)[0] for line in batch["line"]), buckets)
            counted += np.bincount(found, np.repeat(batch["times"].to_numpy(), sizes), buckets).astype("i8")
        yield total(counted)

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted = np.zeros(buckets, "i8")
        for batch in batches:
            found = [b for text in batch["text"] for b in crossing_features(folded_lines(text), buckets)]
            counted += np.bincount(np.array(found, "i8"), minlength=buckets)
        yield total(counted)

    known = texts.select("text").where("text IS NOT NULL")
    lines = known.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    parts = (lines.mapInPandas(within, "bucket int, n long")
             .unionByName(known.where(F.col("text").contains("\n")).mapInPandas(across, "bucket int, n long")))
    out = np.zeros(buckets, "i8")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share of the target over its share of the corpus, rounded down."""
    n = len(corpus)
    ratio = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype("i8")


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each document; a text without words weighs 0.

    Within a batch, the features of each distinct line are looked up once.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        gain = sent.value
        split = [folded_lines(t) for t in texts]
        distinct = {line: i for i, line in enumerate(dict.fromkeys(line for lines in split for line in lines))}
        found, sizes = line_features(distinct, len(gain))
        before = np.concatenate([[0], np.cumsum(gain[found])])
        ends = np.cumsum(sizes)
        sums = before[ends] - before[ends - sizes]
        n, total = np.zeros(len(split), "i8"), np.zeros(len(split), "i8")
        for k, lines in enumerate(split):
            at, crossing = [distinct[line] for line in lines], crossing_features(lines, len(gain))
            n[k] = sizes[at].sum() + len(crossing)
            total[k] = sums[at].sum() + gain[crossing].sum() if crossing else sums[at].sum()
        return pd.DataFrame({"n_features": n, "weight": total // np.maximum(n, 1)})

    return (docs.select("doc_id", weigh("text").alias("_w"))
            .select("doc_id", F.floor((F.col("_w.n_features") + 1) / 2).alias("n_words"), "_w.*"))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 on in the given order.

    Rows are dealt into ranges and numbered within each, so no task holds them all; equal
    rows may swap places.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "ranked")
    # Written once, since a range shuffle that is run again may cut elsewhere.
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    # One row for each range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_range").count()
              .select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    return (dealt.withColumn("_place", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
            .join(F.broadcast(starts), "_range").withColumn("rank", F.col("_before") + F.col("_place"))
            .drop("_range", "_before", "_place"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, by likeness to the texts of ``target``.

    Returns every row's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``; rank
    is NULL if it isn't drawn.  NULL and empty texts have no features, a weight of 0 and are never drawn.
    Rows with the same id share their noise; rows without an id count as one id, after all others in ties.
    An empty target makes all buckets alike but for the corpus's own counts.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    path = run_dir(docs.sparkSession, "weighed")
    weigh_documents(docs, gains).withColumn("score", F.col("weight") + gumbel).write.parquet(path)
    weighed = docs.sparkSession.read.parquet(path)
    able = weighed.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    placed = ranked(able, F.desc("score"), F.asc_nulls_last("doc_id"))
    return (placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))))
