"""Near-duplicate documents by SimHash, found with a grid join over segment bit counts.

A 64-bit fingerprint is embedded as the vector of the numbers of set bits in its
two-bit segments.  The Manhattan distance of two such vectors never exceeds the
number of differing bits, so it bounds from below what the join looks for.  The
vector is cut into bands, so many that fingerprints within the radius are at most 1
apart in one band.  The values of a band are the cells of a grid: every fingerprint stands
in its own cell and looks into the neighbours one step up.  What meets in a cell is
verified by the exact number of differing bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import bound_batches
from wardflow.llm.components import connected_components
from wardflow.sources.tables import run_dir

_LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_EVERY_SECOND_BIT = 0x5555555555555555
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 for a text without words.

    Words are what ASCII white space separates, with A-Z in lower case.  A bit is set if it
    is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, set_bits = xxhash.xxh64_digest, np.zeros(64, "i8")
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        some = zip(starts[i:i + _SHINGLES_AT_ONCE], ends[i:i + _SHINGLES_AT_ONCE])
        hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in some]), "u1").reshape(-1, 8)
        set_bits += np.unpackbits(hashes, axis=1).sum(0, dtype="i4")
    return int(np.packbits(set_bits * 2 > len(starts)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """``simhash`` of a column; NULL counts as a text without words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _bands(max_bits: int) -> list[tuple[int, int]]:
    """First segment and number of segments of each band, for differences of at most 1 in one of them."""
    n = max_bits // 2 + 1
    edges = [32 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Enough links (``a``, ``b``) between the distinct ``fp`` of ``prints`` to connect all within ``max_bits``.

    First each fingerprint is held against the smallest one of its own cells, which
    connects dense groups at the cost of one link for each member.  The grid join then
    returns only pairs that this left apart, so a large group of near copies doesn't
    come out as all of its pairs.
    """
    # Two bits side by side add up to their AND, one place up, and their XOR.
    low, high = (x.bitwiseAND(F.lit(_EVERY_SECOND_BIT)) for x in (F.col("fp"), F.shiftrightunsigned("fp", 1)))
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    vectors = prints.select("fp", counts.alias("counts"))

    def cell(start: int, size: int) -> Column:
        return F.shiftrightunsigned("counts", 2 * start).bitwiseAND(F.lit((1 << 2 * size) - 1))

    bands = _bands(max_bits)
    home = vectors.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), cell(*b).alias("cell")) for i, b in enumerate(bands)])).alias("at")).select("fp", "at.*")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    centres = home.groupBy("band", "cell").agg(F.min("fp").alias("b"))
    held = (home.withColumnRenamed("fp", "a").join(centres, ["band", "cell"])
            .where((F.col("a") != F.col("b")) & (differing <= max_bits)).select("a", "b"))
    groups = connected_components(held, "a", "b").select(F.col("node").alias("fp"), F.col("component").alias("grp"))
    grouped = vectors.join(groups, "fp", "left").select("fp", "counts", F.coalesce("grp", "fp").alias("grp"))

    def around(start: int, size: int, band: int) -> list[Column]:
        own = cell(start, size)
        up = [F.when(own.bitwiseAND(F.lit(3 << 2 * i)) < F.lit(2 << 2 * i), own + F.lit(1 << 2 * i)) for i in range(size)]
        return [F.struct(F.lit(band).alias("band"), c.alias("cell")) for c in (own, *up)]

    looks = (grouped.select(F.col("fp").alias("a"), F.col("grp").alias("grp_a"), F.explode(
        F.array(*[c for i, b in enumerate(bands) for c in around(*b, i)])).alias("at"))
        .select("a", "grp_a", "at.*").where("cell IS NOT NULL"))
    stands = grouped.select(F.col("fp").alias("b"), F.col("grp").alias("grp_b"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), cell(*b).alias("cell")) for i, b in enumerate(bands)])).alias("at")).select("b", "grp_b", "at.*")
    met = looks.join(stands, (looks["band"] == stands["band"]) & (looks["cell"] == stands["cell"])
                     & (F.col("grp_a") != F.col("grp_b")) & (differing <= max_bits))
    return groups.select(F.col("fp").alias("a"), F.col("grp").alias("b")).unionByName(met.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's ``doc_id``, ``fp`` (signed) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included.
    NULL and empty texts have fingerprint 0 and link like any other.  Texts with the
    same fingerprint are joined as one, so copies cost nothing.  Fingerprints are
    written once under the shared folder; everything after reads that narrow table.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = run_dir(spark, "simhash")
    docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).write.parquet(path)
    prints = spark.read.parquet(path)
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(first, max_bits), "a", "b").withColumnRenamed("node", "fp")
    first = first.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    ids = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(first.join(ids, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
