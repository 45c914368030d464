"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with a cosine of at least t are at most sqrt(2 - 2t) apart, so their
projections on any direction are too.  Vectors are sorted by the grid cells, of that
width, in which their projections on the leading principal directions fall, and the
sorted sequence is cut into intervals.  Two intervals can only hold links if their cells
are next to each other in every direction; the others are skipped before any
vector moves.  The remaining pairs of intervals are joined recursively: halves that lie apart are
skipped, small pieces are compared with the exact cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.sources.tables import run_dir

#: Vectors that the principal directions are fitted on at most.  They steer what can
#: be skipped, never what is found.
DIRECTION_SAMPLE = 4096
DIRECTIONS = 6
INTERVAL_ROWS = 1024
_LEAF = 128


def usable(embedding: Column, label: Column) -> Column:
    """Whether a vector can link: a label, and finite components that aren't all zero."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(label.isNotNull() & ~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors divided by a power of two each, which is exact and keeps squares finite, and their lengths."""
    _, exponent = np.frexp(np.abs(vectors).max(1))
    scaled = np.ldexp(vectors, -exponent[:, None])
    return scaled, np.sqrt((scaled * scaled).sum(1))


def principal_directions(vectors: DataFrame, count: int = DIRECTIONS) -> np.ndarray:
    """Leading principal directions of a sample, for its most frequent number of components."""
    rows = vectors.orderBy(F.xxhash64("node"), "node").limit(DIRECTION_SAMPLE).select("embedding").collect()
    sizes = [len(r[0]) for r in rows]
    if not rows:
        return np.zeros((0, 0))
    size = max(set(sizes), key=lambda n: (sizes.count(n), n))
    unit, length = _scaled(np.array([r[0] for r in rows if len(r[0]) == size], "f8"))
    unit /= length[:, None]
    return np.linalg.svd(unit - unit.mean(0), full_matrices=True)[2][:count].T


def _near(low_a, high_a, low_b, high_b) -> bool:
    return bool(((low_a - 1 <= high_b) & (low_b - 1 <= high_a)).all())


def join_intervals(a: dict, b: dict, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all vectors whose cosine is at least ``least``."""
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def visit(a0: int, a1: int, b0: int, b1: int) -> None:
        if same and b1 <= a0 + 1:
            return
        ca, cb = a["cells"][a0:a1], b["cells"][b0:b1]
        if not _near(ca.min(0), ca.max(0), cb.min(0), cb.max(0)):
            return
        if max(a1 - a0, b1 - b0) <= _LEAF:
            cosine = a["vectors"][a0:a1] @ b["vectors"][b0:b1].T
            cosine /= np.outer(a["lengths"][a0:a1], b["lengths"][b0:b1])
            i, j = np.nonzero(cosine >= least)
            i, j = i + a0, j + b0
            found.append((i[i < j], j[i < j]) if same else (i, j))
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            visit(a0, middle, b0, b1)
            visit(middle, a1, b0, b1)
        else:
            middle = (b0 + b1) // 2
            visit(a0, a1, b0, middle)
            visit(a0, a1, middle, b1)

    visit(0, len(a["nodes"]), 0, len(b["nodes"]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, "i8"), np.zeros(0, "i8"))


def _least_reached(i: np.ndarray, j: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` the smallest one that the links ``i``-``j`` (positions) connect it with."""
    least = nodes.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        if (least == before).all():
            return least


def _unpacked(row, side: str, width: int) -> dict:
    part = {k: getattr(row, f"{k}_{side}") for k in ("nodes", "copies", "cells", "vectors")}
    nodes = np.frombuffer(part["nodes"], "<i8")
    vectors, lengths = _scaled(np.frombuffer(part["vectors"], "<f8").reshape(len(nodes), -1))
    return {"nodes": nodes, "copies": np.frombuffer(part["copies"], "<i8"), "vectors": vectors, "lengths": lengths,
            "cells": np.frombuffer(part["cells"], "<i4").reshape(len(nodes), width)}


def cosine_links(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links among distinct vectors: ``node``, ``links`` (rows linked to it) and ``reached``, by pair of intervals.

    ``vectors`` has ``node``, ``label``, ``embedding`` and ``copies``, the rows that a vector stands
    for.  A node's ``links`` add up over its rows; ``reached`` links it to another node so
    that all these links together connect what the found pairs connect.  So a group of
    near-equal vectors gives rows in proportion to its size, not to its pairs.
    """
    spark = vectors.sparkSession
    directions, cell = principal_directions(vectors), math.sqrt(2 - 2 * least) * (1 + 1e-9) + 1e-12
    width = max(1, directions.shape[1])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = []
            for v in batch["embedding"]:
                v, length = _scaled(np.asarray(v, "f8")[None])
                at = v[0] / length[0] @ directions if v.shape[1] == len(directions) else np.zeros(width)
                cells.append(np.floor(at / cell).astype("i4"))
            yield batch.assign(cells=cells, size=[len(v) for v in batch["embedding"]])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n, rows = TaskContext.get().partitionId(), 0, []

        def interval() -> pd.DataFrame:
            cells = np.array([r.cells for r in rows], "<i4")
            return pd.DataFrame([{
                "interval": (part << 32) + n, "label": rows[0].label, "size": rows[0].size_, "low": cells.min(0),
                "high": cells.max(0), "nodes": np.array([r.node for r in rows], "<i8").tobytes(),
                "copies": np.array([r.copies for r in rows], "<i8").tobytes(), "cells": cells.tobytes(),
                "vectors": np.array([r.embedding for r in rows], "<f8").tobytes()}])

        for batch in batches:
            for row in batch.rename(columns={"size": "size_"}).itertuples(index=False):
                if rows and (len(rows) == INTERVAL_ROWS or (row.label, row.size_) != (rows[0].label, rows[0].size_)):
                    yield interval()
                    n, rows = n + 1, []
                rows.append(row)
        if rows:
            yield interval()

    kind = dict(vectors.dtypes)
    placed = vectors.select("node", "label", "embedding", "copies").mapInPandas(
        place, f"node long, label {kind['label']}, embedding {kind['embedding']}, copies long, cells array<int>, size int")
    order = ["label", "size", "cells", "node"]
    path = run_dir(spark, "embedding_join")
    placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        cut, f"interval long, label {kind['label']}, size int, low array<int>, high array<int>, nodes binary, "
             "copies binary, cells binary, vectors binary").write.parquet(path)
    intervals = spark.read.parquet(path)

    # Which intervals lie next to each other shows in their corners alone.
    corners = intervals.select("interval", "label", "size", "low", "high")
    a = corners.select(F.col("interval").alias("a"), "label", "size", F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                       F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)).alias("first_cell"))
    b = corners.select(F.col("interval").alias("b"), "label", "size", F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                       F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("first_cell"))
    apart = F.exists(F.zip_with("low_a", "high_b", lambda x, y: x - 1 > y), lambda x: x) | F.exists(
        F.zip_with("low_b", "high_a", lambda x, y: x - 1 > y), lambda x: x)
    pairs = a.join(b, ["label", "size", "first_cell"]).where((F.col("a") <= F.col("b")) & ~apart).select("a", "b").distinct()

    def side(name: str) -> DataFrame:
        return intervals.select(F.col("interval").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in (
            "nodes", "copies", "cells", "vectors")])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, same = _unpacked(row, "a", width), row.a == row.b
                other = own if same else _unpacked(row, "b", width)
                i, j = join_intervals(own, other, least, same)
                if not len(i):
                    continue
                shift = 0 if same else len(own["nodes"])
                nodes = own["nodes"] if same else np.concatenate([own["nodes"], other["nodes"]])
                links = np.zeros(len(nodes), "i8")
                np.add.at(links, i, other["copies"][j])
                np.add.at(links, j + shift, own["copies"][i])
                reached, hit = _least_reached(i, j + shift, nodes), links > 0
                yield pd.DataFrame({"node": nodes[hit], "links": links[hit], "reached": reached[hit]})

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "node long, links long, reached long")


def near_vectors(table: DataFrame, least: float = 0.98) -> DataFrame:
    """Each vector's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels link when their cosine is at least ``least``.  Vectors that are
    NULL, empty, zero or hold a NULL or non-finite component, and those without a label or
    ``vec_id``, link with nothing; nor do vectors with different numbers of components.  Equal vectors
    are compared as one and count as links of each other.  ``component_id`` is the smallest
    ``vec_id`` reached over links; ``kept`` marks the vector that it names.
    """
    spark = table.sparkSession
    rows = table.select("vec_id", "label", F.when(F.col("vec_id").isNotNull() & usable(F.col("embedding"), F.col("label")), F.col("embedding")).alias("embedding"))
    path = run_dir(spark, "embedding_classes")
    (rows.where("embedding IS NOT NULL").groupBy("label", "embedding")
     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).write.parquet(path))
    classes = spark.read.parquet(path)
    path = run_dir(spark, "embedding_links")
    cosine_links(classes, least).write.parquet(path)
    links = spark.read.parquet(path)
    found = (classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(connected_components(links, "node", "reached"), "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    out = rows.join(found, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
