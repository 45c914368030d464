"""Bronze and per-row cleaning operators.

Each ``*_columns`` function returns named column expressions, so that silver
can build all 62 derived columns in one projection; the DataFrame operators
select them next to the row's identity columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.parse import age_bounds, diag_group, outcome_text, plain_integer, whole_number
from wardflow.functions.text import NULL_TOKENS, null_if_blank_or, null_if_token, recode, strip
from wardflow.schema import (
    COUNT_COLUMNS, DIAG_COLUMNS, DRUG_COLUMNS, LANDING_COLUMNS, SOURCE_COLUMNS,
)

ROW_ID = ("encounter_id",) + LANDING_COLUMNS

# Medication status recode, case-sensitive, applied to the stripped value.
MED_STATUS = {"No": "no", "Steady": "steady", "Up": "increased", "Down": "decreased"}
MED_ACTIVE = {"no": 0, "steady": 1, "increased": 1, "decreased": 1}
# Gender codes, applied to the value exactly as given (no stripping).
GENDER_CODE = {"Male": "M", "Female": "F", "Unknown/Invalid": "U"}
GENDER_FEMALE = {"F": 1, "M": 0}
# Allowed race labels after stripping, with the one respelling.
RACE_LABEL = {"Caucasian": "Caucasian", "AfricanAmerican": "African American",
              "Asian": "Asian", "Hispanic": "Hispanic", "Other": "Other"}
# Readmission outcome flags by normalised outcome: (any, within 30 days).
READMIT_ANY = {"NO": 0, "<30": 1, ">30": 1}
READMIT_30D = {"NO": 0, "<30": 1, ">30": 0}
# Lab placeholders nulled after stripping; case is kept.
LAB_PLACEHOLDERS = ("None", "?", "")
DIAG_PLACEHOLDERS = ("?", "")


def null_token_scrub(raw: DataFrame, columns: tuple[str, ...] = SOURCE_COLUMNS,
                     tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Bronze: placeholder tokens become NULL in every source column; order kept."""
    targets = set(columns)
    return raw.select(*[
        null_if_token(F.col(f"`{c}`"), tokens).alias(c) if c in targets else F.col(f"`{c}`")
        for c in raw.columns
    ])


def snake_name(name: str) -> str:
    """Space, hyphen and slash to underscore, then lower case; camel case is not split."""
    for ch in " -/":
        name = name.replace(ch, "_")
    return name.lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; names that collide after renaming are an error."""
    names = [snake_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after renaming: {dupes}")
    return df.toDF(*names)


def _ident(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in ROW_ID if c in df.columns]


def coerce_counts(df: DataFrame, columns: tuple[str, ...] = COUNT_COLUMNS) -> dict[str, Column]:
    return {c: whole_number(c) for c in columns if c in df.columns}


def diag_clean_columns(df: DataFrame) -> dict[str, Column]:
    out = {}
    for c in DIAG_COLUMNS:
        if c in df.columns:
            out[f"{c}_clean"] = F.upper(null_if_blank_or(c, DIAG_PLACEHOLDERS))
    return out


def diag_group_columns(df: DataFrame) -> dict[str, Column]:
    clean = F.upper(null_if_blank_or("diag_1", DIAG_PLACEHOLDERS))
    return {"diag_1_group": diag_group(clean)}


def med_columns(df: DataFrame, drugs: tuple[str, ...] = DRUG_COLUMNS) -> dict[str, Column]:
    out = {}
    for d in drugs:
        if d in df.columns:
            clean = recode(strip(d), MED_STATUS)
            out[f"{d}_clean"] = clean
            out[f"{d}_clean_active_flag"] = recode(clean, MED_ACTIVE).cast("bigint")
    return out


def active_count_column(df: DataFrame, drugs: tuple[str, ...] = DRUG_COLUMNS) -> dict[str, Column]:
    flags = [F.coalesce(recode(recode(strip(d), MED_STATUS), MED_ACTIVE), F.lit(0))
             for d in drugs if d in df.columns]
    if not flags:
        return {}
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return {"num_active_diabetes_meds": total.cast("bigint")}


def gender_columns(df: DataFrame) -> dict[str, Column]:
    clean = recode("gender", GENDER_CODE)
    return {"gender_clean": clean,
            "gender_female_flag": recode(clean, GENDER_FEMALE).cast("bigint")}


def race_columns(df: DataFrame) -> dict[str, Column]:
    return {"race_clean": recode(strip("race"), RACE_LABEL)}


def readmission_columns(df: DataFrame) -> dict[str, Column]:
    u = outcome_text("readmitted")
    return {"readmitted_raw_clean": u,
            "readmitted_any_flag": recode(u, READMIT_ANY).cast("bigint"),
            "readmitted_30d_flag": recode(u, READMIT_30D).cast("bigint")}


def lab_columns(df: DataFrame) -> dict[str, Column]:
    return {f"{c}_clean": null_if_blank_or(c, LAB_PLACEHOLDERS)
            for c in ("a1cresult", "max_glu_serum") if c in df.columns}


def cleaned_values(bronze: DataFrame) -> DataFrame:
    """Bronze with its counts as bigint and every derived column but the lookup descriptions.

    Three projections: the first converts the counts and recodes the drugs, each with one expression over all of their
    columns, since a copy for every column would make a method too large for the JVM to compile; the second gives each value
    its column; the third derives flags, groups and the active-drug count from cleaned values instead of re-cleaning the raw text.
    """
    first = {}
    for part in (diag_clean_columns, gender_columns, race_columns,
                 readmission_columns, lab_columns):
        first.update(part(bronze))
    absent = [d for d in DRUG_COLUMNS if d not in bronze.columns]
    if absent:
        raise ValueError(f"bronze lacks drug columns: {absent}")
    drugs = DRUG_COLUMNS
    present = [c for c in COUNT_COLUMNS if c in bronze.columns]
    numbers = F.transform(F.array(*present), lambda c: F.coalesce(plain_integer(c), F.when(c.isNotNull(), whole_number(c))))
    # Nearly all statuses are spelled as listed, and needn't be stripped.  The map is a constant, built once.
    listed = F.create_map(*[F.lit(x) for item in MED_STATUS.items() for x in item])
    statuses = F.transform(F.array(*drugs), lambda d: F.coalesce(listed[d], F.when(d.isNotNull(), listed[strip(d)])))
    counts = {c: F.get("__numbers", F.lit(i)) for i, c in enumerate(present)}
    cleaned = bronze.withColumns({"__numbers": numbers, "__statuses": statuses, **first})
    stage1 = cleaned.select(*[counts[c].alias(c) if c in counts else F.col(f"`{c}`") for c in bronze.columns], *first,
                            *[F.get("__statuses", F.lit(i)).alias(f"{d}_clean") for i, d in enumerate(drugs)])
    second = {"diag_1_group": diag_group(F.col("diag_1_clean"))}
    flags = {}
    for d in drugs:
        flags[d] = recode(F.col(f"{d}_clean"), MED_ACTIVE).cast("bigint")
        second[f"{d}_clean_active_flag"] = flags[d]
    if drugs:
        total = F.lit(0)
        for d in drugs:
            total = total + F.coalesce(flags[d], F.lit(0))
        second["num_active_diabetes_meds"] = total.cast("bigint")
    return stage1.select("*", *[e.alias(n) for n, e in second.items()])


def _with_ident(df: DataFrame, keep: list[str], cols: dict[str, Column]) -> DataFrame:
    return df.select(*_ident(df), *[F.col(c) for c in keep],
                     *[e.alias(n) for n, e in cols.items()])


def count_columns_coerce(bronze: DataFrame) -> DataFrame:
    """Row identity plus the eight count columns as bigint (junk to NULL)."""
    return _with_ident(bronze, [], coerce_counts(bronze))


def age_bracket_parse(bronze: DataFrame) -> DataFrame:
    low, high = age_bounds("age")
    return _with_ident(bronze, ["age"], {"age_low": low, "age_high": high})


def diag_code_clean(bronze: DataFrame) -> DataFrame:
    return _with_ident(bronze, list(DIAG_COLUMNS), diag_clean_columns(bronze))


def primary_diag_group(bronze: DataFrame) -> DataFrame:
    clean = F.upper(null_if_blank_or("diag_1", DIAG_PLACEHOLDERS))
    return _with_ident(bronze, [], {"diag_1_clean": clean, "diag_1_group": diag_group(clean)})


def med_status_recode(bronze: DataFrame) -> DataFrame:
    return _with_ident(bronze, [], med_columns(bronze))


def active_med_count(bronze: DataFrame) -> DataFrame:
    return _with_ident(bronze, [], active_count_column(bronze))


def gender_encode(bronze: DataFrame) -> DataFrame:
    return _with_ident(bronze, ["gender"], gender_columns(bronze))


def race_encode(bronze: DataFrame) -> DataFrame:
    return _with_ident(bronze, ["race"], race_columns(bronze))


def readmission_flags(bronze: DataFrame) -> DataFrame:
    return _with_ident(bronze, ["readmitted"], readmission_columns(bronze))


def lab_result_clean(bronze: DataFrame) -> DataFrame:
    return _with_ident(bronze, [], lab_columns(bronze))
