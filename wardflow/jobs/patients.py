"""Per-patient jobs and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs import sql as S
from wardflow.jobs.cleaning import bronze
from wardflow.operators import patients

_WITH = "WITH " + S.BRONZE + " "


def patient_encounter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.patient_encounter_counts(bronze(spark, tables_dir))


PATIENT_ENCOUNTER_COUNTS_SQL = _WITH + (
    "SELECT patient_nbr, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(DISTINCT encounter_id) AS BIGINT) AS n_encounters, "
    f"{S.count_if(S.is_any())} AS n_readmitted_rows FROM bronze WHERE patient_nbr IS NOT NULL "
    "GROUP BY patient_nbr")


def frequent_patients_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.frequent_patients_top(bronze(spark, tables_dir))


FREQUENT_PATIENTS_TOP_SQL = _WITH + (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, patient_nbr ASC) AS INTEGER) AS rank, "
    "patient_nbr, n AS n_encounters FROM (SELECT patient_nbr, CAST(count(DISTINCT encounter_id) AS BIGINT) "
    "AS n FROM bronze WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr) "
    "ORDER BY n DESC, patient_nbr ASC LIMIT 100")


def first_encounter_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.first_encounter_per_patient(bronze(spark, tables_dir))


FIRST_ENCOUNTER_PER_PATIENT_SQL = _WITH + (
    "SELECT patient_nbr, arg_min(encounter_id, [lpad(ltrim(encounter_id, '0'), 64, '0'), "
    "encounter_id]) AS first_encounter_id, "
    "CAST(count(DISTINCT encounter_id) AS BIGINT) AS n_encounters FROM bronze "
    "WHERE patient_nbr IS NOT NULL AND regexp_matches(encounter_id, '^[0-9]+$') GROUP BY patient_nbr")


def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.approx_distinct_patients(bronze(spark, tables_dir))


def approx_distinct_patients_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.approx_distinct_patients_by_age(bronze(spark, tables_dir))


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.approx_stay_quantiles(bronze(spark, tables_dir))
