"""Per-row cleaning operators on small rows built here."""

from pyspark.sql import functions as F

from helpers import rows_of
from wardflow.operators import cleaning, summaries
from wardflow.schema import DRUG_COLUMNS


def test_bronze_idempotent_and_ordered(spark):
    raw = rows_of(spark, [{"race": "?", "gender": " ?", "weight": "NA"}, {"race": "Asian"}])
    once = cleaning.null_token_scrub(raw)
    twice = cleaning.null_token_scrub(once)
    assert once.columns == raw.columns
    assert once.collect() == twice.collect()
    r = once.orderBy("encounter_id").collect()
    assert (r[0]["race"], r[0]["gender"], r[0]["weight"]) == (None, " ?", None)


def test_diag_clean_idempotent(spark):
    df = rows_of(spark, [{"diag_1": " v57 ", "diag_2": " ?", "diag_3": "\t"}, {"diag_1": "250.83"}])
    out = cleaning.diag_code_clean(df).orderBy("encounter_id").collect()
    assert [(r.diag_1_clean, r.diag_2_clean, r.diag_3_clean) for r in out] == [
        ("V57", None, None), ("250.83", None, None)]


def test_med_recode_and_count(spark):
    df = rows_of(spark, [{"metformin": "No", "insulin": " Up", "acarbose": "Down", "examide": "up"},
                         {}])
    med = cleaning.med_status_recode(df).orderBy("encounter_id").collect()
    assert (med[0].metformin_clean, med[0].metformin_clean_active_flag) == ("no", 0)
    assert (med[0].insulin_clean, med[0].insulin_clean_active_flag) == ("increased", 1)
    assert (med[0].acarbose_clean, med[0].acarbose_clean_active_flag) == ("decreased", 1)
    assert (med[0].examide_clean, med[0].examide_clean_active_flag) == (None, None)
    cnt = cleaning.active_med_count(df).orderBy("encounter_id").collect()
    assert [r.num_active_diabetes_meds for r in cnt] == [2, 0]
    assert len(cleaning.med_status_recode(df).columns) == 3 + 2 * len(DRUG_COLUMNS)


def test_gender_race_readmission(spark):
    df = rows_of(spark, [
        {"gender": "Female", "race": "AfricanAmerican", "readmitted": " no "},
        {"gender": "Unknown/Invalid", "race": " Asian ", "readmitted": "<30"},
        {"gender": " Male", "race": "African American", "readmitted": ">30"},
        {"gender": "Male", "race": "caucasian", "readmitted": "maybe"},
        {"gender": None, "race": None, "readmitted": None}])
    g = cleaning.gender_encode(df).orderBy("encounter_id").collect()
    assert [(r.gender_clean, r.gender_female_flag) for r in g] == [
        ("F", 1), ("U", None), (None, None), ("M", 0), (None, None)]
    rc = cleaning.race_encode(df).orderBy("encounter_id").collect()
    assert [r.race_clean for r in rc] == ["African American", "Asian", None, None, None]
    f = cleaning.readmission_flags(df).orderBy("encounter_id").collect()
    assert [(r.readmitted_raw_clean, r.readmitted_any_flag, r.readmitted_30d_flag) for r in f] == [
        ("NO", 0, 0), ("<30", 1, 1), (">30", 1, 0), ("MAYBE", None, None), (None, None, None)]
    m = summaries.overall_metrics(df).first()
    assert abs(m.readmission_rate_any - 0.8) < 1e-9 and abs(m.readmission_rate_30d - 0.2) < 1e-9


def test_labs_keep_case(spark):
    df = rows_of(spark, [{"a1cresult": " >8", "max_glu_serum": "NORM"},
                         {"a1cresult": "None", "max_glu_serum": " none"}, {"a1cresult": "?"}])
    out = cleaning.lab_result_clean(df).orderBy("encounter_id").collect()
    assert [(r.a1cresult_clean, r.max_glu_serum_clean) for r in out] == [
        (">8", "NORM"), (None, "none"), (None, None)]


def test_overall_metrics_median_and_counts(spark):
    df = rows_of(spark, [{"time_in_hospital": s, "patient_nbr": p} for s, p in
                         [("1", "a"), ("2", "a"), ("3", None), ("10", "b"), (None, "0")]])
    m = summaries.overall_metrics(df).first()
    assert m.mean_length_of_stay_days == 4.0 and m.median_length_of_stay_days == 2.5
    assert m.n_encounters == 5 and m.n_unique_patients == 3


def test_race_gender_counts_non_null_ids(spark):
    df = rows_of(spark, [{"race": "Asian", "gender": "Male", "readmitted": "NO"},
                         {"race": "Asian", "gender": "Male", "readmitted": None, "encounter_id": None}])
    r = summaries.race_gender_summary(df).first()
    assert r.n_encounters == 1 and r.readmission_rate == 0.5


def test_summary_sort_nulls_last(spark):
    df = rows_of(spark, [{"age": a} for a in [None, "[10-20)", "60-70", "[0-10)"]])
    out = [r.age for r in summaries.readmission_by_age(df).collect()]
    assert out == ["60-70", "[0-10)", "[10-20)", None]


def test_group_counts_sum_to_rows(spark, sf001):
    from wardflow.jobs.cleaning import bronze
    b = bronze(spark, sf001)
    n = b.count()
    for table in (summaries.readmission_by_age(b), summaries.readmission_by_insulin(b),
                  summaries.stay_distribution(b), summaries.readmission_by_diag_group(b)):
        assert table.agg(F.sum("n_encounters")).first()[0] == n
    o = summaries.overall_metrics(b).first()
    assert o.readmission_rate_30d <= o.readmission_rate_any


def test_quality_report_parts_agree(spark, sf001):
    from wardflow.jobs.cleaning import bronze
    from wardflow.operators import quality
    b = bronze(spark, sf001)
    rep = quality.bronze_quality_report(b).first()
    md, lc = rep.missing_and_duplicates, rep.logical_checks
    assert md.row_count == b.count() and md.column_count == 52
    prof = {r.column: (r.missing_count, r.missing_pct) for r in quality.missing_value_profile(b).collect()}
    assert {m.column: (m.missing_count, m.missing_pct) for m in md.missing_by_column} == prof
    assert md.duplicates_all_rows == quality.duplicate_row_count(b).first()[0]
    assert md.duplicates_by_encounter_id == quality.duplicate_key_count(b).first()[0]
    age = quality.age_bracket_check(b).first().asDict()
    stay = quality.stay_range_check(b).first().asDict()
    gender = quality.gender_domain_check(b).first().asDict()
    assert {k: lc[k] for k in age} == age and {k: lc[k] for k in stay} == stay
    assert {k: lc[k] for k in gender} == gender


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from helpers import bag
    from wardflow.jobs.cleaning import bronze
    from wardflow.operators import deliveries, patients, quality
    b = bronze(spark, sf001)
    ops = [summaries.overall_metrics, summaries.race_gender_summary, quality.duplicate_row_count,
           quality.missing_value_profile, patients.patient_encounter_counts,
           deliveries.encounter_upsert, summaries.medication_usage_summary]
    for op in ops:
        one = bag(op(b.coalesce(1)).collect())
        many = bag(op(b.repartition(7, "patient_nbr")).collect())
        assert one == many, op.__name__


def test_different_rows_of_one_hash_are_no_duplicates(spark, monkeypatch):
    from wardflow.operators import quality
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c"), ("d", "e")], "x string, y string")
    assert quality.duplicate_row_count(rows).first()[0] == 3
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit("same"))
    assert quality.duplicate_row_count(rows).first()[0] == 3
    assert quality.duplicate_row_count(rows.where("false")).first()[0] == 0
