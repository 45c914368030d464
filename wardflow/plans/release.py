"""A table of encounters to share outside the hospital: tokens for ids, and no small groups.

A token is the HMAC-SHA256 of an id under a secret.  Whoever lacks the secret can't try out all ids.  The
secret travels inside a Python function, never as a value in a query, so no plan, log or output shows it.
"""

from __future__ import annotations

import hmac
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.enrich import join_stored

GROUP = ("age", "gender_clean", "race_clean")
RELEASED = ("age", "gender_clean", "race_clean", "admission_type_desc", "discharge_disposition_desc", "admission_source_desc",
            "time_in_hospital", "num_medications", "diag_1_group", "insulin_clean", "num_active_diabetes_meds", "a1cresult_clean",
            "readmitted_any_flag", "readmitted_30d_flag")
#: Shorter secrets could be guessed.
LEAST_SECRET_BYTES = 16


def token(ids: str, kind: str, secret: bytes) -> Column:
    """The token of the ids in a column; NULL for NULL.  Different kinds of ids never share tokens."""
    if len(secret) < LEAST_SECRET_BYTES:
        raise ValueError(f"the secret needs {LEAST_SECRET_BYTES} bytes or more")

    @F.pandas_udf("string")
    def sign(values: pd.Series) -> pd.Series:
        known = {v: hmac.digest(secret, f"{kind}:{v}".encode(), "sha256").hex() for v in values.dropna().unique()}
        return values.map(known).astype(object).where(values.notna(), None)

    return sign(ids)


def deidentified_release(silver: DataFrame, secret: bytes, least_patients: int = 10) -> DataFrame:
    """Silver rows with ids replaced by tokens, without the groups of fewer than ``least_patients`` known patients.

    A group is all rows of the same age bracket, gender and race, where missing is a value of its own.
    """
    patients = silver.select(*GROUP, "patient_nbr").where("patient_nbr IS NOT NULL").distinct()
    large = patients.groupBy(*GROUP).agg(F.count("*").alias("n")).where(F.col("n") >= least_patients)
    large = large.select(*[F.col(c).alias(f"_{c}") for c in GROUP])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP])
    kept = join_stored(silver.select("patient_nbr", "encounter_id", *RELEASED), large, same, "left_semi")
    return kept.select(token("patient_nbr", "patient", secret).alias("patient_token"),
                       token("encounter_id", "encounter", secret).alias("encounter_token"), *RELEASED)
