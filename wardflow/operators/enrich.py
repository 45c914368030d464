"""Lookup joins and lookup-file checks.

Lookup sides are written first, so Spark knows their size in bytes and decides
by it whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.schema import LOOKUP_KEYS
from wardflow.sources.tables import stored


def join_stored(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` with ``small``, which is written first so that Spark can pick the strategy."""
    return big.join(stored(small, "join_side"), on, how)


def lookup_table(parsed: DataFrame, key_name: str, file_name: str | None = None) -> DataFrame:
    """``(id, description)`` rows of one lookup block, picked by its header key name."""
    rows = parsed.where(F.col("key_name") == key_name)
    if file_name is not None:
        rows = rows.where(F.col("file_name") == file_name)
    return rows.select("id", "description")


def lookup_enrich(bronze: DataFrame, parsed: DataFrame, file_name: str | None = None,
                  keys: tuple[tuple[str, str], ...] = LOOKUP_KEYS,
                  keep: list[str] | None = None) -> DataFrame:
    """Left-joins each lookup's description on its id, compared as exact text.

    Unmatched and NULL ids get a NULL description; a duplicated lookup id
    repeats the row once per match.  Output keeps ``keep`` (default: all input
    columns) then the description columns, in key order.
    """
    keep = list(bronze.columns) if keep is None else keep
    parsed = stored(parsed, "lookups")
    out = bronze
    for key, desc in keys:
        if key not in bronze.columns:
            raise ValueError(f"lookup key column {key!r} is missing")
        lk = lookup_table(parsed, key, file_name).select(
            F.col("id").alias(f"__id_{key}"), F.col("description").alias(desc))
        out = out.join(lk, out[key] == lk[f"__id_{key}"], "left").drop(f"__id_{key}")
    return out.select(*[F.col(f"`{c}`") for c in keep], *[desc for _, desc in keys])


def unmatched_lookup_ids(bronze: DataFrame, parsed: DataFrame, file_name: str | None = None,
                         keys: tuple[tuple[str, str], ...] = LOOKUP_KEYS) -> DataFrame:
    """Per lookup key: non-NULL bronze ids that match no lookup id, with their row counts.

    One scan: each row is unpivoted into its (key_name, id) pairs, counted with
    partial aggregation, and only the distinct pairs meet the lookup ids in an
    anti join.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).alias("id")) for k, _ in keys])
    counts = (bronze.select(F.inline(pairs)).where(F.col("id").isNotNull())
              .groupBy("key_name", "id").agg(F.count(F.lit(1)).alias("n_rows")))
    names = [k for k, _ in keys]
    lk = parsed.where(F.col("key_name").isin(*names) & F.col("id").isNotNull())
    if file_name is not None:
        lk = lk.where(F.col("file_name") == file_name)
    return join_stored(counts, lk.select("key_name", "id"), ["key_name", "id"], how="left_anti")


def lookup_key_conflicts(parsed: DataFrame) -> DataFrame:
    """Lookup ids listed on more than one data line of one block, with their descriptions."""
    grouped = parsed.groupBy("file_name", "block", "key_name", "id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.array_sort(F.collect_list(F.struct("line_no", "description"))).alias("__d"))
    return grouped.where(F.col("n_entries") > 1).select(
        "file_name", "block", "key_name", "id", "n_entries",
        F.transform("__d", lambda s: s["description"]).alias("descriptions"))
