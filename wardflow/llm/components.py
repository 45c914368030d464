"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.sources.tables import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of ``links`` with ``component``, the smallest node that it reaches.

    Links have no direction; loops and repeats are harmless, rows with a NULL end are
    left out.  Each pass hangs a node's larger neighbours, then its smaller ones, on the smallest
    of them, which shortens all paths at once: passes grow with the logarithm of a
    component's width.  A pass ends in a reliable checkpoint, so a lost executor
    costs one pass at most.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    pairs, seen = pairs.checkpoint(), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    nodes = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
