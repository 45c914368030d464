"""Per-row cleaning jobs: bronze and each derived column family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs import sql as S
from wardflow.operators import cleaning
from wardflow.schema import COUNT_COLUMNS, DIAG_COLUMNS, DRUG_COLUMNS
from wardflow.sources.tables import read_table


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters with placeholder tokens nulled: the bronze layer."""
    return cleaning.null_token_scrub(read_table(spark, tables_dir, "encounters"))


_ID = "encounter_id, source_file, landed_at"
_WITH = "WITH " + S.BRONZE + " "


def null_token_scrub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze(spark, tables_dir)


NULL_TOKEN_SCRUB_SQL = _WITH + f"SELECT {S.BRONZE_SELECT} FROM bronze"


def age_bracket_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.age_bracket_parse(bronze(spark, tables_dir))


AGE_BRACKET_PARSE_SQL = _WITH + (
    f"SELECT {_ID}, age, {S.age_low('age')} AS age_low, {S.age_high('age')} AS age_high FROM bronze")


def count_columns_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.count_columns_coerce(bronze(spark, tables_dir))


COUNT_COLUMNS_COERCE_SQL = _WITH + (
    f"SELECT {_ID}, " + ", ".join(f"{S.whole(c)} AS {c}" for c in COUNT_COLUMNS) + " FROM bronze")


def diag_code_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.diag_code_clean(bronze(spark, tables_dir))


DIAG_CODE_CLEAN_SQL = _WITH + (
    f"SELECT {_ID}, diag_1, diag_2, diag_3, "
    + ", ".join(f"{S.diag_clean(c)} AS {c}_clean" for c in DIAG_COLUMNS) + " FROM bronze")


def primary_diag_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.primary_diag_group(bronze(spark, tables_dir))


PRIMARY_DIAG_GROUP_SQL = _WITH + (
    f"SELECT {_ID}, d AS diag_1_clean, {S.diag_group('d')} AS diag_1_group "
    f"FROM (SELECT *, {S.diag_clean('diag_1')} AS d FROM bronze)")


def _med_sql(d: str) -> tuple[str, str]:
    clean = S.recode(S.strip(S.q(d)), cleaning.MED_STATUS)
    return clean, S.recode(clean, cleaning.MED_ACTIVE)


def med_status_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.med_status_recode(bronze(spark, tables_dir))


MED_STATUS_RECODE_SQL = _WITH + (
    f"SELECT {_ID}, " + ", ".join(
        f"{_med_sql(d)[0]} AS {d}_clean, CAST({_med_sql(d)[1]} AS BIGINT) AS {d}_clean_active_flag"
        for d in DRUG_COLUMNS) + " FROM bronze")


def active_med_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.active_med_count(bronze(spark, tables_dir))


ACTIVE_MED_COUNT_SQL = _WITH + (
    f"SELECT {_ID}, CAST(" + " + ".join(f"coalesce({_med_sql(d)[1]}, 0)" for d in DRUG_COLUMNS)
    + " AS BIGINT) AS num_active_diabetes_meds FROM bronze")


def gender_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.gender_encode(bronze(spark, tables_dir))


_G = S.recode("gender", cleaning.GENDER_CODE)
GENDER_ENCODE_SQL = _WITH + (
    f"SELECT {_ID}, gender, {_G} AS gender_clean, "
    f"CAST({S.recode(_G, cleaning.GENDER_FEMALE)} AS BIGINT) AS gender_female_flag FROM bronze")


def race_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.race_encode(bronze(spark, tables_dir))


RACE_ENCODE_SQL = _WITH + (
    f"SELECT {_ID}, race, {S.recode(S.strip('race'), cleaning.RACE_LABEL)} AS race_clean FROM bronze")


def readmission_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.readmission_flags(bronze(spark, tables_dir))


_U = S.outcome("readmitted")
READMISSION_FLAGS_SQL = _WITH + (
    f"SELECT {_ID}, readmitted, {_U} AS readmitted_raw_clean, "
    f"CAST({S.recode(_U, cleaning.READMIT_ANY)} AS BIGINT) AS readmitted_any_flag, "
    f"CAST({S.recode(_U, cleaning.READMIT_30D)} AS BIGINT) AS readmitted_30d_flag FROM bronze")


def lab_result_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.lab_result_clean(bronze(spark, tables_dir))


LAB_RESULT_CLEAN_SQL = _WITH + (
    f"SELECT {_ID}, {S.null_if_stripped('a1cresult', cleaning.LAB_PLACEHOLDERS)} AS a1cresult_clean, "
    f"{S.null_if_stripped('max_glu_serum', cleaning.LAB_PLACEHOLDERS)} AS max_glu_serum_clean FROM bronze")
