"""Column lists of the encounter extract and of the derived layers."""

from __future__ import annotations

# The 23 diabetes medication columns, in extract order, as stored in tables
# (hyphens of the sender's header replaced by underscores).
DRUG_COLUMNS: tuple[str, ...] = (
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide",
    "examide", "citoglipton", "insulin", "glyburide_metformin",
    "glipizide_metformin", "glimepiride_pioglitazone",
    "metformin_rosiglitazone", "metformin_pioglitazone",
)

# The 50 source columns of an encounter extract, in extract order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "encounter_id", "patient_nbr", "race", "gender", "age", "weight",
    "admission_type_id", "discharge_disposition_id", "admission_source_id",
    "time_in_hospital", "payer_code", "medical_specialty",
    "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient",
    "diag_1", "diag_2", "diag_3", "number_diagnoses",
    "max_glu_serum", "a1cresult",
    *DRUG_COLUMNS,
    "change", "diabetesmed", "readmitted",
)

# The same 50 columns as senders spell them in extract headers.
SENDER_HEADER: tuple[str, ...] = (
    "encounter_id", "patient_nbr", "race", "gender", "age", "weight",
    "admission_type_id", "discharge_disposition_id", "admission_source_id",
    "time_in_hospital", "payer_code", "medical_specialty",
    "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient",
    "diag_1", "diag_2", "diag_3", "number_diagnoses",
    "max_glu_serum", "A1Cresult",
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide",
    "examide", "citoglipton", "insulin", "glyburide-metformin",
    "glipizide-metformin", "glimepiride-pioglitazone",
    "metformin-rosiglitazone", "metformin-pioglitazone",
    "change", "diabetesMed", "readmitted",
)

# Columns added when an extract file lands.
LANDING_COLUMNS: tuple[str, ...] = ("source_file", "landed_at")

BRONZE_COLUMNS: tuple[str, ...] = SOURCE_COLUMNS + LANDING_COLUMNS

# Integer count columns, coerced from text in silver.
COUNT_COLUMNS: tuple[str, ...] = (
    "time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses",
)

DIAG_COLUMNS: tuple[str, ...] = ("diag_1", "diag_2", "diag_3")

LAB_COLUMNS: tuple[str, ...] = ("a1cresult", "max_glu_serum")

# Lookup keys and the description column each adds.
LOOKUP_KEYS: tuple[tuple[str, str], ...] = (
    ("admission_type_id", "admission_type_desc"),
    ("discharge_disposition_id", "discharge_disposition_desc"),
    ("admission_source_id", "admission_source_desc"),
)

# Header columns an extract file must carry to be usable.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "encounter_id", "patient_nbr", "race", "gender", "age",
    "admission_type_id", "discharge_disposition_id", "admission_source_id",
    "time_in_hospital", "num_medications", "diag_1", "insulin", "readmitted",
)

OPTIONAL_COLUMNS: tuple[str, ...] = tuple(c for c in SOURCE_COLUMNS if c not in REQUIRED_COLUMNS)

KEY = "encounter_id"

BRONZE_DDL = ", ".join(
    [f"`{c}` string" for c in SOURCE_COLUMNS] + ["source_file string", "landed_at timestamp"]
)


def derived_silver_columns() -> list[str]:
    """Names of the 62 columns silver adds to bronze, in order."""
    cols = [f"{c}_clean" for c in DIAG_COLUMNS] + ["diag_1_group"]
    for d in DRUG_COLUMNS:
        cols += [f"{d}_clean", f"{d}_clean_active_flag"]
    cols += ["num_active_diabetes_meds", "gender_clean", "gender_female_flag", "race_clean",
             "readmitted_raw_clean", "readmitted_any_flag", "readmitted_30d_flag",
             "a1cresult_clean", "max_glu_serum_clean"]
    cols += [desc for _, desc in LOOKUP_KEYS]
    return cols
