"""Per-patient views and approximate distinct counts.

One placeholder patient number may hold a large share of all rows.  Every
per-patient count here is an aggregation (never a window or a collected
group), so Spark combines each patient's rows on the map side and the hot
patient costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.parse import readmitted_any, whole_number
from wardflow.operators.summaries import top_ranked

# Relative standard deviation of the HyperLogLog++ sketches: the 2% (overall)
# and 5% (per bracket) error allowed are about 2.7 and 5 standard deviations.
# A smaller rsd doubles the sketch per step and its aggregation buffer with it.
APPROX_RSD_OVERALL = 0.0075
APPROX_RSD_GROUP = 0.01
# Rank accuracy of the stay quantile sketch (1/accuracy is the rank error).
QUANTILE_ACCURACY = 10_000
STAY_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def patient_encounter_counts(bronze: DataFrame) -> DataFrame:
    rows = bronze.where(F.col("patient_nbr").isNotNull())
    return rows.groupBy("patient_nbr").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("encounter_id").alias("n_encounters"),
        F.count_if(readmitted_any("readmitted")).cast("bigint").alias("n_readmitted_rows"))


def frequent_patients_top(bronze: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with most distinct non-NULL encounter ids (ties by patient_nbr)."""
    rows = bronze.where(F.col("patient_nbr").isNotNull())
    agg = rows.groupBy("patient_nbr").agg(F.count_distinct("encounter_id").alias("n_encounters"))
    return top_ranked(agg, k, [F.col("n_encounters").desc(), F.col("patient_nbr").asc()],
                      ["patient_nbr", "n_encounters"])


def first_encounter_per_patient(bronze: DataFrame) -> DataFrame:
    """Each patient's numerically least all-digit encounter id and count of such ids.

    Digit strings compare numerically as (length without leading zeros, text),
    which needs no cast and so has no overflow for long ids.
    """
    rows = bronze.where(F.col("patient_nbr").isNotNull() & F.col("encounter_id").rlike("^[0-9]+\\z"))
    digits = F.regexp_replace("encounter_id", "^0+", "")
    key = F.struct(F.length(digits).alias("n"), digits.alias("d"), F.col("encounter_id").alias("e"))
    return rows.groupBy("patient_nbr").agg(
        F.min(key)["e"].alias("first_encounter_id"),
        F.count_distinct("encounter_id").alias("n_encounters"))


def approx_distinct_patients(bronze: DataFrame) -> DataFrame:
    return bronze.agg(F.approx_count_distinct("patient_nbr", APPROX_RSD_OVERALL)
                      .cast("double").alias("approx_unique_patients"))


def approx_distinct_patients_by_age(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("age").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.approx_count_distinct("patient_nbr", APPROX_RSD_GROUP).cast("double")
        .alias("approx_unique_patients"))


def approx_stay_quantiles(bronze: DataFrame, ps: tuple[float, ...] = STAY_QUANTILES) -> DataFrame:
    """Approximate stay quantiles; each is a stay value that occurs in the data."""
    stay = whole_number("time_in_hospital")
    q = bronze.agg(F.percentile_approx(stay, list(ps), QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("stay_days"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"),
                                            F.col("stay_days").cast("bigint"))
