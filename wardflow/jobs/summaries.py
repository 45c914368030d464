"""Summary jobs: cohort metrics and readmission rates by dimension."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs import sql as S
from wardflow.jobs.cleaning import bronze
from wardflow.operators import cleaning, summaries
from wardflow.operators.enrich import lookup_table
from wardflow.schema import DRUG_COLUMNS
from wardflow.sources.lookup import lookup_file_parse
from wardflow.sources.sinks import read_csv, write_ordered_csv
from wardflow.sources.tables import read_table, run_dir, shared_dir, stored

LOOKUP_FILE = "ids_mapping.csv"
_WITH = "WITH " + S.BRONZE + " "
_ANY, _30D = S.is_any(), S.is_30d()


SUMMARY_SCHEMAS = {
    "overall_metrics": "n_encounters bigint, n_unique_patients bigint, mean_length_of_stay_days double, "
                       "median_length_of_stay_days double, mean_num_medications double, "
                       "readmission_rate_any double, readmission_rate_30d double",
    "readmission_by_age": "age string, n_encounters bigint, readmission_rate double",
    "readmission_by_insulin": "insulin string, n_encounters bigint, readmission_rate double",
    "race_gender_summary": "race string, gender string, n_encounters bigint, mean_los_days double, "
                           "readmission_rate double",
}


def _as_csv(spark: SparkSession, name: str, table: DataFrame, *order: str) -> DataFrame:
    """Write ``table`` as one ordered headed CSV file and return it read back with its types."""
    path = os.path.join(run_dir(spark, name), name)
    write_ordered_csv(table, path, *[F.col(k).asc_nulls_last() for k in order])
    return read_csv(spark, path, SUMMARY_SCHEMAS[name], multiline=True)


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row cohort summary, written as a headed CSV."""
    return _as_csv(spark, "overall_metrics", summaries.overall_metrics(bronze(spark, tables_dir)))


OVERALL_METRICS_SQL = _WITH + (
    "SELECT CAST(count(*) AS BIGINT) AS n_encounters, "
    "CAST(count(DISTINCT patient_nbr) AS BIGINT) AS n_unique_patients, "
    f"avg({S.whole('time_in_hospital')}) AS mean_length_of_stay_days, "
    f"CAST(median({S.whole('time_in_hospital')}) AS DOUBLE) AS median_length_of_stay_days, "
    f"avg({S.whole('num_medications')}) AS mean_num_medications, "
    f"{S.rate(_ANY)} AS readmission_rate_any, {S.rate(_30D)} AS readmission_rate_30d FROM bronze")


def readmission_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and readmission rate per raw age, written as an ordered headed CSV."""
    table = summaries.readmission_by(bronze(spark, tables_dir), "age")
    return _as_csv(spark, "readmission_by_age", table, "age")


def _by_sql(key: str) -> str:
    return _WITH + (f"SELECT {key}, CAST(count(*) AS BIGINT) AS n_encounters, "
                    f"{S.rate(_ANY)} AS readmission_rate FROM bronze GROUP BY {key} "
                    f"ORDER BY {key} ASC NULLS LAST")


READMISSION_BY_AGE_SQL = _by_sql("age")


def readmission_by_insulin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and readmission rate per raw insulin status, written as an ordered headed CSV."""
    table = summaries.readmission_by(bronze(spark, tables_dir), "insulin")
    return _as_csv(spark, "readmission_by_insulin", table, "insulin")


READMISSION_BY_INSULIN_SQL = _by_sql("insulin")


def race_gender_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean stay and readmission rate per raw (race, gender), written as an ordered CSV."""
    table = summaries.race_gender_summary(bronze(spark, tables_dir))
    return _as_csv(spark, "race_gender_summary", table, "race", "gender")


RACE_GENDER_SUMMARY_SQL = _WITH + (
    "SELECT race, gender, CAST(count(encounter_id) AS BIGINT) AS n_encounters, "
    f"avg({S.whole('time_in_hospital')}) AS mean_los_days, {S.rate(_ANY)} AS readmission_rate "
    "FROM bronze GROUP BY race, gender ORDER BY race ASC NULLS LAST, gender ASC NULLS LAST")


def _rates_sql(key_expr: str, name: str, source: str = "bronze") -> str:
    return (f"SELECT {key_expr} AS {name}, CAST(count(*) AS BIGINT) AS n_encounters, "
            f"{S.rate(_ANY)} AS readmission_rate_any, {S.rate(_30D)} AS readmission_rate_30d "
            f"FROM {source} GROUP BY 1")


def readmission_by_diag_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.readmission_by_diag_group(bronze(spark, tables_dir))


READMISSION_BY_DIAG_GROUP_SQL = _WITH + _rates_sql(S.diag_group(S.diag_clean("diag_1")), "diag_1_group")


def readmission_by_active_med_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.readmission_by_active_med_count(bronze(spark, tables_dir))


_ACTIVE = "CAST(" + " + ".join(
    f"coalesce({S.recode(S.recode(S.strip(S.q(d)), cleaning.MED_STATUS), cleaning.MED_ACTIVE)}, 0)"
    for d in DRUG_COLUMNS) + " AS BIGINT)"
READMISSION_BY_ACTIVE_MED_COUNT_SQL = _WITH + _rates_sql(_ACTIVE, "num_active_diabetes_meds")


def lookups(spark: SparkSession, tables_dir: str, file_name: str = LOOKUP_FILE) -> DataFrame:
    """The parsed lookup file in use, checkpointed once so every join reuses it.

    It is stored first, so that Spark joins it by its size.
    """
    shared_dir(spark)
    lines = read_table(spark, tables_dir, "mapping_lines").where(F.col("file_name") == file_name)
    return stored(lookup_file_parse(lines), "lookups")


def _by_lookup(spark: SparkSession, tables_dir: str, key: str, desc: str) -> DataFrame:
    lk = lookup_table(lookups(spark, tables_dir), key)
    return summaries.readmission_by_lookup(bronze(spark, tables_dir), lk, key, desc)


def _by_lookup_sql(key: str, desc: str) -> str:
    return ("WITH " + S.BRONZE + ", " + S.LOOKUPS + f", g AS ({_rates_sql(key, key)}) "
            f"SELECT g.{key}, l.description AS {desc}, g.n_encounters, g.readmission_rate_any, "
            f"g.readmission_rate_30d FROM g LEFT JOIN {S.lookup_of(key)} l ON g.{key} = l.id")


READMISSION_BY_ADMISSION_TYPE_SQL = _by_lookup_sql("admission_type_id", "admission_type_desc")
READMISSION_BY_DISCHARGE_DISPOSITION_SQL = _by_lookup_sql("discharge_disposition_id",
                                                          "discharge_disposition_desc")
READMISSION_BY_ADMISSION_SOURCE_SQL = _by_lookup_sql("admission_source_id", "admission_source_desc")


def readmission_by_admission_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_lookup(spark, tables_dir, "admission_type_id", "admission_type_desc")


def readmission_by_discharge_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_lookup(spark, tables_dir, "discharge_disposition_id", "discharge_disposition_desc")


def readmission_by_admission_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _by_lookup(spark, tables_dir, "admission_source_id", "admission_source_desc")


def stay_by_diag_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.stay_by_diag_group(bronze(spark, tables_dir))


STAY_BY_DIAG_GROUP_SQL = _WITH + (
    f"SELECT g AS diag_1_group, CAST(count(*) AS BIGINT) AS n_encounters, CAST(count(s) AS BIGINT) "
    "AS n_with_stay, avg(s) AS mean_stay, CAST(median(s) AS DOUBLE) AS median_stay, max(s) AS max_stay "
    f"FROM (SELECT {S.diag_group(S.diag_clean('diag_1'))} AS g, {S.whole('time_in_hospital')} AS s "
    "FROM bronze) GROUP BY g")


def readmission_by_prior_inpatient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.readmission_by_prior_inpatient(bronze(spark, tables_dir))


READMISSION_BY_PRIOR_INPATIENT_SQL = _WITH + _rates_sql(S.whole("number_inpatient"), "number_inpatient")


def stay_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.stay_by_age(bronze(spark, tables_dir))


STAY_BY_AGE_SQL = _WITH + (
    "SELECT age, CAST(count(*) AS BIGINT) AS n_encounters, CAST(count(s) AS BIGINT) AS n_with_stay, "
    "avg(s) AS mean_stay, CAST(median(s) AS DOUBLE) AS median_stay, max(s) AS max_stay "
    f"FROM (SELECT age, {S.whole('time_in_hospital')} AS s FROM bronze) GROUP BY age")


def stay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.stay_distribution(bronze(spark, tables_dir))


STAY_DISTRIBUTION_SQL = _WITH + (
    f"SELECT s AS stay_days, CAST(count(*) AS BIGINT) AS n_encounters, "
    "count(*) / (SELECT count(*) FROM bronze) AS share "
    f"FROM (SELECT {S.whole('time_in_hospital')} AS s FROM bronze) GROUP BY s")


def medication_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.medication_usage_summary(bronze(spark, tables_dir))


MEDICATION_USAGE_SUMMARY_SQL = _WITH + " UNION ALL ".join(
    f"SELECT {S.lit(d)} AS drug, st AS status, CAST(count(*) AS BIGINT) AS n_encounters, "
    "count(*) / (SELECT count(*) FROM bronze) AS share, "
    f"{S.rate('r')} AS readmission_rate FROM (SELECT {S.recode(S.strip(S.q(d)), cleaning.MED_STATUS)} "
    f"AS st, {_ANY} AS r FROM bronze) GROUP BY st" for d in DRUG_COLUMNS)


def lab_result_readmission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.lab_result_readmission(bronze(spark, tables_dir))


LAB_RESULT_READMISSION_SQL = _WITH + " UNION ALL ".join(
    f"SELECT {S.lit(lab)} AS lab, v AS value, CAST(count(*) AS BIGINT) AS n_encounters, "
    f"{S.rate('a')} AS readmission_rate_any, {S.rate('b')} AS readmission_rate_30d FROM (SELECT "
    f"{S.null_if_stripped(lab, cleaning.LAB_PLACEHOLDERS)} AS v, {_ANY} AS a, {_30D} AS b FROM bronze) "
    "GROUP BY v" for lab in ("a1cresult", "max_glu_serum"))


def readmission_by_specialty_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.readmission_by_specialty_top(bronze(spark, tables_dir))


READMISSION_BY_SPECIALTY_TOP_SQL = _WITH + (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, medical_specialty ASC) AS INTEGER) AS rank, "
    "medical_specialty, n AS n_encounters, r AS readmission_rate FROM ("
    f"SELECT medical_specialty, CAST(count(*) AS BIGINT) AS n, {S.rate(_ANY)} AS r FROM bronze "
    "WHERE medical_specialty IS NOT NULL GROUP BY medical_specialty) "
    "ORDER BY n DESC, medical_specialty ASC LIMIT 20")


def readmission_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.readmission_rollup(bronze(spark, tables_dir))


READMISSION_ROLLUP_SQL = _WITH + (
    "SELECT CAST(bit_count(grouping(age, g, r)) AS INTEGER) AS level, age, g AS gender_clean, "
    "r AS race_clean, CAST(count(*) AS BIGINT) AS n_encounters, "
    f"{S.rate('a')} AS readmission_rate_any, {S.rate('b')} AS readmission_rate_30d FROM ("
    f"SELECT age, {S.recode('gender', cleaning.GENDER_CODE)} AS g, "
    f"{S.recode(S.strip('race'), cleaning.RACE_LABEL)} AS r, {_ANY} AS a, {_30D} AS b FROM bronze) "
    "GROUP BY ROLLUP (age, g, r)")


def summary_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write readmission_by_age as one ordered headed CSV and read it back with its types."""
    path = os.path.join(run_dir(spark, "summary_csv_roundtrip"), "readmission_by_age")
    table = summaries.readmission_by(bronze(spark, tables_dir), "age")
    write_ordered_csv(table, path, F.col("age").asc_nulls_last())
    return read_csv(spark, path, SUMMARY_SCHEMAS["readmission_by_age"], multiline=True)


SUMMARY_CSV_ROUNDTRIP_SQL = READMISSION_BY_AGE_SQL
