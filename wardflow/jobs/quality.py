"""Quality-check jobs over bronze."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs import sql as S
from wardflow.jobs.cleaning import bronze
from wardflow.operators import quality
from wardflow.schema import BRONZE_COLUMNS, COUNT_COLUMNS, SOURCE_COLUMNS
from wardflow.sources.sinks import write_parquet
from wardflow.sources.tables import run_dir

_WITH = "WITH " + S.BRONZE + " "


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_value_profile(bronze(spark, tables_dir))


MISSING_VALUE_PROFILE_SQL = _WITH + " UNION ALL ".join(
    f"SELECT {S.lit(c)} AS \"column\", {S.count_if(S.q(c) + ' IS NULL')} AS missing_count, "
    f"CAST({S.count_if(S.q(c) + ' IS NULL')} AS DOUBLE) / nullif(count(*), 0) AS missing_pct FROM bronze"
    for c in BRONZE_COLUMNS)


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_row_count(bronze(spark, tables_dir))


DUPLICATE_ROW_COUNT_SQL = _WITH + (
    "SELECT CAST((SELECT count(*) FROM bronze) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze)) "
    "AS BIGINT) AS duplicates_all_rows")


def duplicate_encounter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_key_count(bronze(spark, tables_dir), "encounter_id")


DUPLICATE_ENCOUNTER_COUNT_SQL = _WITH + (
    "SELECT CAST((SELECT count(*) FROM bronze) - (SELECT count(*) FROM (SELECT DISTINCT encounter_id "
    "FROM bronze)) AS BIGINT) AS duplicates_by_encounter_id")


def age_bracket_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.age_bracket_check(bronze(spark, tables_dir))


AGE_BRACKET_CHECK_SQL = _WITH + (
    "SELECT min(lo) AS age_min_observed, max(hi) AS age_max_observed, "
    f"{S.count_if('age IS NOT NULL AND lo IS NULL')} AS age_invalid_rows, "
    f"{S.count_if('lo IS NOT NULL AND (lo < 0 OR hi > 120)')} AS age_out_of_0_120 "
    f"FROM (SELECT age, {S.age_low('age')} AS lo, {S.age_high('age')} AS hi FROM bronze)")


def stay_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stay_range_check(bronze(spark, tables_dir))


STAY_RANGE_CHECK_SQL = _WITH + (
    f"SELECT {S.count_if('v IS NULL')} AS time_in_hospital_invalid_rows, "
    f"{S.count_if('v < 1')} AS time_in_hospital_less_than_1, "
    f"{S.count_if('v > 14')} AS time_in_hospital_greater_than_14 "
    f"FROM (SELECT {S.decimal('time_in_hospital')} AS v FROM bronze)")


def gender_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.gender_domain_check(bronze(spark, tables_dir))


GENDER_DOMAIN_CHECK_SQL = _WITH + (
    "SELECT coalesce(list_sort(list(DISTINCT gender)), []) AS gender_unique_values, "
    "coalesce(list_sort(list(DISTINCT gender) FILTER (WHERE gender NOT IN "
    f"({', '.join(S.lit(g) for g in quality.GENDER_DOMAIN)}))), []) AS gender_invalid_values "
    "FROM bronze WHERE gender IS NOT NULL")


def invalid_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with an unparseable age or stay, written as their own quarantine table."""
    path = os.path.join(run_dir(spark, "invalid_value_rows"), "quarantine")
    write_parquet(quality.invalid_value_rows(bronze(spark, tables_dir)), path)
    return spark.read.parquet(path)


INVALID_VALUE_ROWS_SQL = _WITH + (
    "SELECT encounter_id, source_file, landed_at, age, time_in_hospital, age_invalid, stay_invalid FROM ("
    f"SELECT *, (age IS NOT NULL AND {S.age_low('age')} IS NULL) AS age_invalid, "
    f"(time_in_hospital IS NOT NULL AND {S.decimal('time_in_hospital')} IS NULL) AS stay_invalid "
    "FROM bronze) WHERE age_invalid OR stay_invalid")


def count_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_column_stats(bronze(spark, tables_dir))


COUNT_COLUMN_STATS_SQL = _WITH + " UNION ALL ".join(
    f"SELECT {S.lit(c)} AS \"column\", {S.count_if(c + ' IS NULL')} AS n_null, "
    f"{S.count_if(f'{c} IS NOT NULL AND v_{c} IS NULL')} AS n_invalid, "
    f"CAST(count(v_{c}) AS BIGINT) AS n_valid, min(v_{c}) AS min_value, max(v_{c}) AS max_value, "
    f"avg(v_{c}) AS mean_value FROM (SELECT {c}, {S.whole(c)} AS v_{c} FROM bronze)"
    for c in COUNT_COLUMNS)


def daily_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_quality_trend(bronze(spark, tables_dir))


DAILY_QUALITY_TREND_SQL = _WITH + (
    "SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, "
    "CAST(count(DISTINCT source_file) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_rows, "
    f"{S.count_if(f'age IS NOT NULL AND {S.age_low('age')} IS NULL')} AS age_invalid, "
    f"{S.count_if(S.decimal('time_in_hospital') + ' IS NULL')} AS stay_invalid, "
    f"{S.count_if('gender IS NOT NULL AND gender NOT IN (' + ', '.join(S.lit(g) for g in quality.GENDER_DOMAIN) + ')')} AS gender_invalid, "
    f"{S.count_if('readmitted IS NULL')} AS readmitted_missing FROM bronze GROUP BY 1")


def missing_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_profile_by_file(bronze(spark, tables_dir))


MISSING_PROFILE_BY_FILE_SQL = _WITH + "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT source_file, landed_at, {S.lit(c)} AS \"column\", CAST(count(*) AS BIGINT) AS n_rows, "
    f"{S.count_if(S.q(c) + ' IS NULL')} AS missing_count, "
    f"CAST({S.count_if(S.q(c) + ' IS NULL')} AS DOUBLE) / count(*) AS missing_pct "
    "FROM bronze GROUP BY source_file, landed_at" for c in SOURCE_COLUMNS) + ") WHERE missing_count > 0"


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_quality_report(bronze(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_shape(bronze(spark, tables_dir))


TABLE_SHAPE_SQL = _WITH + (
    f"SELECT CAST(count(*) AS BIGINT) AS row_count, CAST({len(BRONZE_COLUMNS)} AS BIGINT) AS column_count "
    "FROM bronze")
