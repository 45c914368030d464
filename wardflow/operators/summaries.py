"""Readmission and length-of-stay summaries.

Summaries group on raw bronze values (NULL is a group of its own) and test the
raw outcome: a row is readmitted unless its outcome reads NO, so a NULL or
unknown outcome counts as readmitted and every row is in the denominator.
All grouping keys have small domains; Spark aggregates them partially on each
executor, so only one row per key and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.parse import diag_group, readmitted_30d, readmitted_any, whole_number
from wardflow.functions.text import null_if_blank_or, strip
from wardflow.operators.cleaning import (
    DIAG_PLACEHOLDERS, GENDER_CODE, MED_STATUS, RACE_LABEL, active_count_column, lab_columns,
)
from wardflow.functions.text import recode
from wardflow.schema import DRUG_COLUMNS


def rate(pred: Column) -> Column:
    """Share of rows where ``pred`` holds; NULL over no rows."""
    return F.avg(pred.cast("int")).cast("double")


def _any() -> Column:
    return readmitted_any("readmitted")


def _30d() -> Column:
    return readmitted_30d("readmitted")


def sort_nulls_last(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def preview_rows(df: DataFrame, *keys: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``keys`` (NULLs last): a per-task top-n and an n-row merge."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def overall_metrics(bronze: DataFrame) -> DataFrame:
    """One row over all rows: counts, mean and exact median stay, rates."""
    stay = whole_number("time_in_hospital")
    meds = whole_number("num_medications")
    # Apart from the median, or Spark would keep one for each patient.  Both sides are one row.
    patients = bronze.agg(F.count_distinct("patient_nbr").alias("n_unique_patients"))
    rest = bronze.agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.avg(stay).cast("double").alias("mean_length_of_stay_days"),
        F.median(stay).cast("double").alias("median_length_of_stay_days"),
        F.avg(meds).cast("double").alias("mean_num_medications"),
        rate(_any()).alias("readmission_rate_any"),
        rate(_30d()).alias("readmission_rate_30d"))
    return rest.crossJoin(patients).select(
        "n_encounters", "n_unique_patients", "mean_length_of_stay_days", "median_length_of_stay_days",
        "mean_num_medications", "readmission_rate_any", "readmission_rate_30d")


def readmission_by(bronze: DataFrame, key: str | Column, name: str | None = None,
                   with_30d: bool = False, rate_name: str = "readmission_rate") -> DataFrame:
    """Row count and readmission rate(s) per value of ``key``, NULL its own group."""
    k = F.col(key) if isinstance(key, str) else key
    name = name or (key if isinstance(key, str) else "key")
    aggs = [F.count(F.lit(1)).alias("n_encounters")]
    if with_30d:
        aggs += [rate(_any()).alias("readmission_rate_any"), rate(_30d()).alias("readmission_rate_30d")]
    else:
        aggs += [rate(_any()).alias(rate_name)]
    return bronze.groupBy(k.alias(name)).agg(*aggs)


def readmission_by_age(bronze: DataFrame) -> DataFrame:
    return sort_nulls_last(readmission_by(bronze, "age"), "age")


def readmission_by_insulin(bronze: DataFrame) -> DataFrame:
    return sort_nulls_last(readmission_by(bronze, "insulin"), "insulin")


def race_gender_summary(bronze: DataFrame) -> DataFrame:
    """Per raw (race, gender): non-NULL encounter ids, mean stay, readmission rate of all rows."""
    out = bronze.groupBy("race", "gender").agg(
        F.count("encounter_id").alias("n_encounters"),
        F.avg(whole_number("time_in_hospital")).cast("double").alias("mean_los_days"),
        rate(_any()).alias("readmission_rate"))
    return sort_nulls_last(out, "race", "gender")


def _diag_1_group() -> Column:
    return diag_group(F.upper(null_if_blank_or("diag_1", DIAG_PLACEHOLDERS)))


def readmission_by_diag_group(bronze: DataFrame) -> DataFrame:
    return readmission_by(bronze, _diag_1_group(), "diag_1_group", with_30d=True)


def readmission_by_active_med_count(bronze: DataFrame) -> DataFrame:
    n = active_count_column(bronze)["num_active_diabetes_meds"]
    return readmission_by(bronze, n, "num_active_diabetes_meds", with_30d=True)


def readmission_by_lookup(bronze: DataFrame, lookup: DataFrame, key: str, desc: str) -> DataFrame:
    """Rates per raw lookup id, then the id's description by exact-text left match.

    The fact table is aggregated first; only the aggregated ids meet the lookup.
    """
    agg = readmission_by(bronze, key, with_30d=True)
    lk = lookup.select(F.col("id").alias("__id"), F.col("description").alias(desc))
    joined = agg.join(lk, agg[key] == lk["__id"], "left")
    return joined.select(key, desc, "n_encounters", "readmission_rate_any", "readmission_rate_30d")


def stay_by_diag_group(bronze: DataFrame) -> DataFrame:
    stay = whole_number("time_in_hospital")
    return bronze.groupBy(_diag_1_group().alias("diag_1_group")).agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.count(stay).alias("n_with_stay"),
        F.avg(stay).cast("double").alias("mean_stay"),
        F.median(stay).cast("double").alias("median_stay"),
        F.max(stay).alias("max_stay"))


def readmission_by_prior_inpatient(bronze: DataFrame) -> DataFrame:
    """Rows and rates per coerced number of prior inpatient visits (NULL its own group)."""
    return readmission_by(bronze, whole_number("number_inpatient"), "number_inpatient", with_30d=True)


def stay_by_age(bronze: DataFrame) -> DataFrame:
    """Length-of-stay statistics per raw age bracket (NULL its own group)."""
    stay = whole_number("time_in_hospital")
    return bronze.groupBy("age").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.count(stay).alias("n_with_stay"),
        F.avg(stay).cast("double").alias("mean_stay"),
        F.median(stay).cast("double").alias("median_stay"),
        F.max(stay).alias("max_stay"))


def stay_distribution(bronze: DataFrame) -> DataFrame:
    """Rows per coerced stay value (NULL included) and each value's share of all rows."""
    hist = bronze.groupBy(whole_number("time_in_hospital").alias("stay_days")).agg(
        F.count(F.lit(1)).alias("n_encounters"))
    # The window runs over the histogram (one row per distinct stay), not the table.
    return hist.select("stay_days", "n_encounters",
                       (F.col("n_encounters") / F.sum("n_encounters").over(Window.partitionBy()))
                       .alias("share"))


def medication_usage_summary(bronze: DataFrame, drugs: tuple[str, ...] = DRUG_COLUMNS) -> DataFrame:
    """Per drug and cleaned status: rows, share of all rows and readmission rate.

    Each row is unpivoted into one (drug, status) pair per drug inside the scan
    stage, and partially aggregated before the shuffle.
    """
    present = [d for d in drugs if d in bronze.columns]
    pairs = F.array(*[F.struct(F.lit(d).alias("drug"), recode(strip(d), MED_STATUS).alias("status"))
                      for d in present])
    long = bronze.select(F.inline(pairs), _any().alias("__r"))
    agg = long.groupBy("drug", "status").agg(F.count(F.lit(1)).alias("n_encounters"),
                                             rate(F.col("__r")).alias("readmission_rate"))
    per_drug = Window.partitionBy("drug")
    return agg.select("drug", "status", "n_encounters",
                      (F.col("n_encounters") / F.sum("n_encounters").over(per_drug)).alias("share"),
                      "readmission_rate")


def lab_result_readmission(bronze: DataFrame) -> DataFrame:
    """Per lab test and cleaned result (NULL its own group, case kept): rows and rates."""
    labs = lab_columns(bronze)
    pairs = F.array(*[F.struct(F.lit(c.removesuffix("_clean")).alias("lab"), e.alias("value"))
                      for c, e in labs.items()])
    long = bronze.select(F.inline(pairs), _any().alias("__a"), _30d().alias("__b"))
    return long.groupBy("lab", "value").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        rate(F.col("__a")).alias("readmission_rate_any"),
        rate(F.col("__b")).alias("readmission_rate_30d"))


def top_ranked(agg: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """The first ``k`` rows of ``agg`` by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans a per-partition top-k and a k-row merge; the
    rank window then runs over those k rows only.
    """
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def readmission_by_specialty_top(bronze: DataFrame, k: int = 20) -> DataFrame:
    agg = (bronze.where(F.col("medical_specialty").isNotNull())
           .groupBy("medical_specialty")
           .agg(F.count(F.lit(1)).alias("n_encounters"), rate(_any()).alias("readmission_rate")))
    return top_ranked(agg, k, [F.col("n_encounters").desc(), F.col("medical_specialty").asc()],
                      ["medical_specialty", "n_encounters", "readmission_rate"])


def readmission_rollup(bronze: DataFrame) -> DataFrame:
    """Rates by (age, gender_clean, race_clean) with rollup subtotals and a grand total."""
    dims = bronze.select("age", recode("gender", GENDER_CODE).alias("gender_clean"),
                         recode(strip("race"), RACE_LABEL).alias("race_clean"),
                         _any().alias("__a"), _30d().alias("__b"))
    out = dims.rollup("age", "gender_clean", "race_clean").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_encounters"),
        rate(F.col("__a")).alias("readmission_rate_any"),
        rate(F.col("__b")).alias("readmission_rate_30d"))
    return out.select("level", "age", "gender_clean", "race_clean", "n_encounters",
                      "readmission_rate_any", "readmission_rate_30d")
