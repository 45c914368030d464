"""Data-quality checks on bronze.  They only report; no row is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.parse import age_bounds, decimal_value, whole_number
from wardflow.functions.text import strip
from wardflow.operators.cleaning import ROW_ID
from wardflow.operators.enrich import join_stored
from wardflow.schema import COUNT_COLUMNS, SOURCE_COLUMNS

# Gender values accepted by the domain check, compared exactly.
GENDER_DOMAIN = ("Male", "Female", "Unknown/Invalid")
AGE_LIMITS = (0, 120)
STAY_LIMITS = (1, 14)


def _stack(pairs: list[tuple[str, list]], names: list[str]) -> str:
    """A ``stack`` expression turning per-column aggregates into rows."""
    parts = []
    for label, cols in pairs:
        parts.append("'" + label.replace("'", "\\'") + "'")
        parts += [f"`{c}`" for c in cols]
    return f"stack({len(pairs)}, {', '.join(parts)}) as ({', '.join(names)})"


def table_shape(bronze: DataFrame) -> DataFrame:
    return bronze.agg(F.count(F.lit(1)).alias("row_count"),
                      F.lit(len(bronze.columns)).cast("bigint").alias("column_count"))


def missing_value_profile(bronze: DataFrame) -> DataFrame:
    """Per column: NULL count and the share of rows missing (NULL on an empty table)."""
    cols = bronze.columns
    wide = bronze.agg(F.count(F.lit(1)).alias("__n"),
                      *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}")
                        for i, c in enumerate(cols)])
    long = wide.selectExpr("__n", _stack([(c, [f"m{i}"]) for i, c in enumerate(cols)],
                                         ["column", "missing_count"]))
    return long.select("column", F.col("missing_count").cast("bigint").alias("missing_count"),
                       F.try_divide(F.col("missing_count"), F.col("__n")).cast("double")
                       .alias("missing_pct"))


def missing_profile_by_file(bronze: DataFrame, columns: tuple[str, ...] = SOURCE_COLUMNS) -> DataFrame:
    """Per delivery and source column with a missing value: rows, missing count and share."""
    cols = [c for c in columns if c in bronze.columns]
    wide = bronze.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    long = wide.selectExpr("source_file", "landed_at", "n_rows",
                           _stack([(c, [f"m{i}"]) for i, c in enumerate(cols)],
                                  ["column", "missing_count"]))
    return (long.where(F.col("missing_count") > 0)
            .select("source_file", "landed_at", "column", "n_rows",
                    F.col("missing_count").cast("bigint").alias("missing_count"),
                    (F.col("missing_count") / F.col("n_rows")).alias("missing_pct")))


def duplicate_row_count(bronze: DataFrame) -> DataFrame:
    """Rows minus distinct rows over every column, NULL equal to NULL.

    A row whose hash occurs once has no duplicate.  Only rows that share a hash are
    compared in full, so few whole rows move.
    """
    values = [F.col(f"`{c}`") for c in bronze.columns]
    hashed = bronze.withColumn("__hash", F.xxhash64(*values))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash")
    groups = (join_stored(hashed, repeated, "__hash", how="left_semi").groupBy(*values)
              .agg(F.count(F.lit(1)).alias("__n")))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicates_all_rows"))


def duplicate_key_count(bronze: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Rows minus distinct key values, NULL counting as one value."""
    groups = bronze.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                      .alias(f"duplicates_by_{key}"))


def _age_flags():
    low, high = age_bounds("age")
    invalid = F.col("age").isNotNull() & low.isNull()
    out = low.isNotNull() & ((low < AGE_LIMITS[0]) | (high > AGE_LIMITS[1]))
    return low, high, invalid, out


def age_bracket_check(bronze: DataFrame) -> DataFrame:
    low, high, invalid, out = _age_flags()
    return bronze.agg(F.min(low).alias("age_min_observed"),
                      F.max(high).alias("age_max_observed"),
                      F.count_if(invalid).cast("bigint").alias("age_invalid_rows"),
                      F.count_if(out).cast("bigint").alias("age_out_of_0_120"))


def _stay_flags(col: str = "time_in_hospital"):
    v = decimal_value(col)
    return v.isNull(), v < STAY_LIMITS[0], v > STAY_LIMITS[1]


def stay_range_check(bronze: DataFrame) -> DataFrame:
    invalid, low, high = _stay_flags()
    return bronze.agg(F.count_if(invalid).cast("bigint").alias("time_in_hospital_invalid_rows"),
                      F.count_if(low).cast("bigint").alias("time_in_hospital_less_than_1"),
                      F.count_if(high).cast("bigint").alias("time_in_hospital_greater_than_14"))


def gender_domain_check(bronze: DataFrame, allowed: tuple[str, ...] = GENDER_DOMAIN) -> DataFrame:
    """Distinct non-NULL gender values (code-point order) and those outside ``allowed``.

    Values are made distinct by a distributed grouping first; only the distinct
    domain is gathered into the one report row.
    """
    values = bronze.where(F.col("gender").isNotNull()).select("gender").distinct()
    seen = values.agg(F.array_sort(F.collect_list("gender")).alias("gender_unique_values"))
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    return seen.select(
        F.coalesce("gender_unique_values", F.array().cast("array<string>"))
        .alias("gender_unique_values"),
        F.coalesce(F.filter("gender_unique_values", lambda v: ~F.array_contains(allowed_arr, v)),
                   F.array().cast("array<string>")).alias("gender_invalid_values"))


def invalid_value_rows(bronze: DataFrame) -> DataFrame:
    """Rows whose age or stay is present but fails to parse."""
    _, _, age_bad, _ = _age_flags()
    stay_bad = F.col("time_in_hospital").isNotNull() & decimal_value("time_in_hospital").isNull()
    return (bronze.select(*ROW_ID, "age", "time_in_hospital",
                          age_bad.alias("age_invalid"), stay_bad.alias("stay_invalid"))
            .where(F.col("age_invalid") | F.col("stay_invalid")))


def count_column_stats(bronze: DataFrame, columns: tuple[str, ...] = COUNT_COLUMNS) -> DataFrame:
    """Per count column: NULL, unparseable and valid counts, and min/max/mean of valid values."""
    cols = [c for c in columns if c in bronze.columns]
    aggs = []
    for i, c in enumerate(cols):
        v = whole_number(c)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"a{i}"),
                 F.count_if(F.col(c).isNotNull() & v.isNull()).alias(f"b{i}"),
                 F.count(v).alias(f"c{i}"), F.min(v).alias(f"d{i}"),
                 F.max(v).alias(f"e{i}"), F.avg(v).alias(f"f{i}")]
    wide = bronze.agg(*aggs)
    long = wide.selectExpr(_stack([(c, [f"{k}{i}" for k in "abcdef"]) for i, c in enumerate(cols)],
                                  ["column", "n_null", "n_invalid", "n_valid", "min_value",
                                   "max_value", "mean_value"]))
    return long.select("column", *[F.col(c).cast("bigint").alias(c) for c in
                                   ("n_null", "n_invalid", "n_valid", "min_value", "max_value")],
                       F.col("mean_value").cast("double"))


def utc_date(ts_col: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / 86_400_000_000).cast("int"))


def daily_quality_trend(bronze: DataFrame) -> DataFrame:
    """Per UTC landing day: files, rows and the counts the quality checks flag."""
    _, _, age_bad, _ = _age_flags()
    stay_bad, _, _ = _stay_flags()
    gender_bad = F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDER_DOMAIN)
    return (bronze.withColumn("landing_date", utc_date("landed_at"))
            .groupBy("landing_date")
            .agg(F.count_distinct("source_file").alias("n_files"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(age_bad).cast("bigint").alias("age_invalid"),
                 F.count_if(stay_bad).cast("bigint").alias("stay_invalid"),
                 F.count_if(gender_bad).cast("bigint").alias("gender_invalid"),
                 F.count_if(F.col("readmitted").isNull()).cast("bigint").alias("readmitted_missing")))


def _one_row(*parts: DataFrame) -> DataFrame:
    """Side by side columns of single-row aggregates (each part has exactly one row)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """The nested quality report: missing values and duplicates, then logical checks.

    Shape, missing counts and the age and stay checks share one aggregation
    (one scan); the duplicate counts and the gender domain need their own
    groupings.  Every part is a one-row aggregate, so combining them never
    pairs table rows.
    """
    cols = bronze.columns
    low, high, age_bad, age_out = _age_flags()
    stay_bad, stay_low, stay_high = _stay_flags()
    one = bronze.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
        F.min(low).alias("age_min_observed"), F.max(high).alias("age_max_observed"),
        F.count_if(age_bad).cast("bigint").alias("age_invalid_rows"),
        F.count_if(age_out).cast("bigint").alias("age_out_of_0_120"),
        F.count_if(stay_bad).cast("bigint").alias("time_in_hospital_invalid_rows"),
        F.count_if(stay_low).cast("bigint").alias("time_in_hospital_less_than_1"),
        F.count_if(stay_high).cast("bigint").alias("time_in_hospital_greater_than_14"))
    missing = F.array(*[F.struct(F.lit(c).alias("column"),
                                 F.col(f"m{i}").cast("bigint").alias("missing_count"),
                                 F.try_divide(F.col(f"m{i}"), F.col("row_count")).cast("double")
                                 .alias("missing_pct"))
                        for i, c in enumerate(cols)])
    dup_rows = duplicate_row_count(bronze)
    dup_keys = (duplicate_key_count(bronze) if "encounter_id" in cols
                else bronze.sparkSession.range(1).select(
                    F.lit(None).cast("bigint").alias("duplicates_by_encounter_id")))
    merged = _one_row(one, dup_rows, dup_keys, gender_domain_check(bronze))
    return merged.select(
        F.struct(F.col("row_count"), F.lit(len(cols)).cast("bigint").alias("column_count"),
                 missing.alias("missing_by_column"), "duplicates_all_rows",
                 "duplicates_by_encounter_id").alias("missing_and_duplicates"),
        F.struct("age_min_observed", "age_max_observed", "age_invalid_rows", "age_out_of_0_120",
                 "time_in_hospital_invalid_rows", "time_in_hospital_less_than_1",
                 "time_in_hospital_greater_than_14", "gender_unique_values",
                 "gender_invalid_values").alias("logical_checks"))
