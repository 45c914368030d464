"""Comparisons over the current encounters: sites against what their patients would lead one to expect, and comorbidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.parse import diag_group
from wardflow.operators.cleaning import diag_clean_columns, readmission_columns
from wardflow.operators.enrich import join_stored
from wardflow.schema import DIAG_COLUMNS

SITE_PATTERN = r"(?s)([^/]*)/[^/]*\z"


def site_readmission_ratio(current: DataFrame) -> DataFrame:
    """Each site's 30-day readmissions over the number expected for its mix of ages and diagnosis groups.

    The expected value of an encounter is the mean over all sites of those with the same age bracket and
    group.  Rows without a known outcome don't count.  A site is the folder that the file came in, NULL without one.
    """
    flag = readmission_columns(current)["readmitted_30d_flag"]
    source = F.col("source_file")
    site = F.when(F.length(source) - F.length(F.replace(source, F.lit("/"), F.lit(""))) >= 2, F.regexp_extract(source, SITE_PATTERN, 1))
    rows = current.select(site.alias("site"), "age", diag_group(diag_clean_columns(current)["diag_1_clean"]).alias("diag"), flag.alias("flag"))
    # From here on there is one row for each site, age and group.
    cells = rows.where("flag IS NOT NULL").groupBy("site", "age", "diag").agg(F.count("*").alias("n"), F.sum("flag").alias("readmitted"))
    rates = cells.groupBy("age", "diag").agg((F.sum("readmitted") / F.sum("n")).alias("rate")).toDF("_age", "_diag", "rate")
    met = join_stored(cells, rates, F.col("age").eqNullSafe(F.col("_age")) & F.col("diag").eqNullSafe(F.col("_diag")), "inner")
    found = met.groupBy("site").agg(F.sum("n").alias("n_encounters"), F.sum("readmitted").alias("n_readmitted"),
                                    F.sum(F.col("n") * F.col("rate")).alias("n_expected"))
    return found.withColumn("ratio", F.try_divide(F.col("n_readmitted").cast("double"), "n_expected"))


def diagnosis_pairs(current: DataFrame) -> DataFrame:
    """Which diagnosis categories occur together, and how much more often than if they were independent (``lift``).

    A category is a cleaned code up to its first point.  An encounter counts once for each of its pairs.
    """
    codes = F.array(*[F.substring_index(c, ".", 1) for c in diag_clean_columns(current).values()])
    held = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c != "")))
    rows = current.select(held.alias("held")).where(F.size("held") > 0)
    single = rows.select(F.explode("held").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    places = [(i, j) for j in range(len(DIAG_COLUMNS)) for i in range(j)]
    pairs = F.array(*[F.struct(F.get("held", F.lit(i)).alias("category_a"), F.get("held", F.lit(j)).alias("category_b")) for i, j in places])
    together = (rows.select(F.inline(pairs)).where("category_b IS NOT NULL").groupBy("category_a", "category_b")
                .agg(F.count("*").alias("n_together")))
    out = join_stored(together, single.toDF("category_a", "n_a"), "category_a", "inner")
    out = join_stored(out, single.toDF("category_b", "n_b"), "category_b", "inner")
    total = rows.count()
    lift = F.col("n_together").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return out.select("category_a", "category_b", "n_together", "n_a", "n_b", lift.alias("lift"))
