"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard has many virtual nodes on a ring.  A row belongs to the first node
clockwise from its own position.  A shard takes its rows in ring order until it
holds its share; the rows beyond that continue clockwise to the next nodes with
room.  As shares add up to all rows, shard sizes differ by one row at most, and a
change in the number of shards moves few rows.

The ring is cut into equal slots, so everything that depends on other rows is worked
out on a table with one line for each slot, whatever the size of the input.  Which
overflowing row gets which free place follows from two running sums over that
table: from the slot after which demand never falls behind supply, the k-th row
that overflows takes the k-th free place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.sources.tables import shared_dir

LEAST_SLOTS = 8192
VIRTUAL_NODES = 64


def ring_slots(n_shards: int) -> int:
    """Slots for so many shards, a power of two: four or more for each virtual node, so that few share one."""
    return max(LEAST_SLOTS, 1 << (4 * VIRTUAL_NODES * n_shards - 1).bit_length())


def _slot(position: Column, slots: int) -> Column:
    """The ring slot of a 64-bit hash."""
    return F.shiftrightunsigned(position, 64 - slots.bit_length() + 1).cast("int")


def ring(spark, n_shards: int) -> DataFrame:
    """Each slot with the shard of the first virtual node at or after it, clockwise."""
    n_slots = ring_slots(n_shards)
    nodes = (spark.range(n_shards * VIRTUAL_NODES)
             .select((F.col("id") % n_shards).cast("int").alias("shard"), (F.col("id") / n_shards).cast("int").alias("copy"))
             .select("shard", _slot(F.xxhash64(F.lit("node"), "shard", "copy"), n_slots).alias("slot"))
             .groupBy("slot").agg(F.min("shard").alias("shard")))
    # The first node stands a second time one turn on, for the slots after the last node.
    first = nodes.agg(F.min_by("shard", "slot").alias("first_shard"))
    slots = spark.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    ahead = Window.orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, 0)  # a running frame, seen from the end
    return (slots.join(nodes, "slot", "left").crossJoin(F.broadcast(first))  # one row
            .select("slot", F.coalesce(F.last("shard", ignorenulls=True).over(ahead), "first_shard").alias("shard")))


def _places(counts: DataFrame, n_shards: int) -> DataFrame:
    """For runs of rows in a slot, by rank from ``low`` to below ``high``: their shard and first place there."""
    before = Window.unboundedPreceding
    own = Window.partitionBy("shard").orderBy("slot")
    every = Window.partitionBy()
    # A share is a whole number of rows; the first shards take what is left over.
    total = F.sum("n").over(every)
    share = F.floor(total / n_shards) + F.when(F.col("shard") < total % n_shards, 1).otherwise(0)
    home = (counts.withColumn("share", share)
            .withColumn("start", F.coalesce(F.sum("n").over(own.rowsBetween(before, -1)), F.lit(0)))
            .withColumn("demand", F.sum("n").over(Window.partitionBy("shard")))
            .withColumn("kept", F.greatest(F.lit(0), F.least("n", F.col("share") - F.col("start")))))
    # A shard's free places are dealt out evenly over its slots.
    free = F.greatest(F.lit(0), F.col("share") - F.col("demand"))
    k, of = F.row_number().over(own) - 1, F.count("*").over(Window.partitionBy("shard"))
    around = Window.orderBy("slot")
    flow = (home.withColumn("free", free)
            .withColumn("room", F.floor(F.col("free") * (k + 1) / of) - F.floor(F.col("free") * k / of))
            .withColumn("over", F.col("n") - F.col("kept"))
            .withColumn("level", F.sum(F.col("over") - F.col("room")).over(around.rowsBetween(before, 0)))
            .withColumn("turn", F.min_by("slot", F.struct("level", "slot")).over(every))
            .withColumn("step", F.pmod(F.col("slot") - F.col("turn") - 1, F.lit(ring_slots(n_shards)))))
    turned = Window.orderBy("step").rowsBetween(before, -1)
    flow = (flow.withColumn("over_from", F.coalesce(F.sum("over").over(turned), F.lit(0)))
            .withColumn("room_from", F.coalesce(F.sum("room").over(turned), F.lit(0)))
            .withColumn("place", F.least("demand", "share") + F.coalesce(
                F.sum("room").over(Window.partitionBy("shard").orderBy("step").rowsBetween(before, -1)), F.lit(0))))
    flow = flow.checkpoint()
    stay = flow.where("kept > 0").select("slot", F.lit(0).cast("long").alias("low"), F.col("kept").alias("high"),
                                         "shard", F.col("start").alias("place"))
    # Cut the line of overflowing rows wherever a slot's rows or a node's free places begin.
    line = Window.orderBy("at").rowsBetween(before, 0)
    cuts = (flow.where("over > 0").select(F.col("over_from").alias("at"), F.struct("slot", "over_from", "kept").alias("row"),
                                          F.lit(None).cast("struct<shard:int,room_from:long,place:long>").alias("node"))
            .unionByName(flow.where("room > 0").select(
                F.col("room_from").alias("at"), F.lit(None).cast("struct<slot:int,over_from:long,kept:long>").alias("row"),
                F.struct("shard", "room_from", "place").alias("node")))
            .groupBy("at").agg(F.max("row").alias("row"), F.max("node").alias("node"))
            .select("at", F.last("row", ignorenulls=True).over(line).alias("row"),
                    F.last("node", ignorenulls=True).over(line).alias("node"),
                    F.lead("at").over(Window.orderBy("at")).alias("until")))
    last = F.coalesce("until", F.lit((1 << 63) - 1))
    low = F.col("at") - F.col("row.over_from") + F.col("row.kept")
    move = cuts.select("row.slot", low.alias("low"), F.when(F.col("until").isNull(), last).otherwise(
        F.col("until") - F.col("row.over_from") + F.col("row.kept")).alias("high"),
        "node.shard", (F.col("node.place") + F.col("at") - F.col("node.room_from")).alias("place"))
    return stay.unionByName(move)


def shard_rows(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, from 0 without gaps).

    ``size`` is the text's UTF-8 bytes and 8 more.  Rows without a key go by their text.
    Rows that are equal in key and text are interchangeable.  An empty table gives an
    empty result.  Texts are read once and not shuffled; the ranking within slots moves four
    numbers for each row, and no slot has more than its share of the hashes.
    """
    rows = docs.select(
        F.col(key).alias(key), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"))
    position = F.when(F.col(key).isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64(key))
    rows = rows.withColumn("position", position).withColumn("ring_slot", _slot(F.col("position"), ring_slots(n_shards)))
    ranks = Window.partitionBy("ring_slot").orderBy("position", key, "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(ranks).cast("long") - 1)
    counts = (ring(docs.sparkSession, n_shards).join(rows.groupBy(F.col("ring_slot").alias("slot")).count(), "slot", "left")
              .select("slot", "shard", F.coalesce("count", F.lit(0)).alias("n")))
    shared_dir(docs.sparkSession)
    places = _places(counts.checkpoint(), n_shards).select(F.col("slot").alias("ring_slot"), "low", "high", "shard", "place")
    # At most three runs for each slot: a bound that doesn't depend on the input.
    return (ranked.join(F.broadcast(places), "ring_slot").where("rank >= low AND rank < high")
            .select(key, "size", "text_crc32", "shard", (F.col("place") + F.col("rank") - F.col("low")).alias("slot")))
