"""A star schema of the current encounters: one fact table, four dimension tables.

Keys are numbers that tasks give out side by side: a dimension's distinct rows are dealt into ranges, numbered within each,
and shifted by the rows of the ranges before.  A missing value is a value like any other, so every fact has all its keys.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.schema import LOOKUP_KEYS

#: Each dimension with its attributes; its key is named after it.
DIMENSIONS: dict[str, tuple[str, ...]] = {
    "demographics": ("age", "gender_clean", "race_clean"),
    **{key.removesuffix("_id"): (key, desc) for key, desc in LOOKUP_KEYS},
}
FACTS = ("encounter_id", "patient_nbr", "insulin", "diag_1_group", "time_in_hospital", "num_medications",
         "num_active_diabetes_meds", "readmitted_any_flag", "readmitted_30d_flag")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_keys(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """Distinct ``rows`` with a number from 1 on as ``key``; ``folder`` keeps them as they were dealt."""
    order = [F.asc_nulls_first(c) for c in rows.columns]
    dealt = _written(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), folder)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn("_number", number).join(starts, "_range").select(
        (F.col("_before") + F.col("_number")).cast("bigint").alias(key), *rows.columns)


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def build_star(silver: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write ``facts`` and the dimensions of ``silver`` under ``out_dir``, a new folder; returns the written tables.

    ``silver`` has one row for each encounter.
    """
    columns = dict.fromkeys([*FACTS, *[c for columns in DIMENSIONS.values() for c in columns]])
    facts, tables = _written(silver.select(*columns), os.path.join(out_dir, "_wide")), {}
    for name, columns in DIMENSIONS.items():
        # Written first, so Spark knows the size of a dimension before it joins it.
        keyed = with_keys(facts.select(*columns).distinct(), f"{name}_key", os.path.join(out_dir, f"_dealt_{name}"))
        tables[name] = _written(keyed, os.path.join(out_dir, name))
    for name, columns in DIMENSIONS.items():
        facts = facts.join(tables[name], _same(facts, tables[name], columns)).select(
            *[facts[c] for c in facts.columns if c not in columns], f"{name}_key")
    return {"facts": _written(facts, os.path.join(out_dir, "facts")), **tables}


def read_star(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact table with all attributes of its dimensions."""
    return reduce(lambda rows, name: rows.join(tables[name], f"{name}_key"), DIMENSIONS, tables["facts"])
