"""Approximate counts, quantiles and the risk model against exact answers."""

from pyspark.sql import functions as F

from wardflow.functions.parse import whole_number
from wardflow.jobs import patients
from wardflow.jobs.cleaning import bronze


def test_approx_distinct_within_bounds(spark, sf01):
    b = bronze(spark, sf01)
    exact = b.agg(F.count_distinct("patient_nbr")).first()[0]
    est = patients.approx_distinct_patients(spark, sf01).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    ex = {r[0]: r[1] for r in b.groupBy("age").agg(F.count_distinct("patient_nbr")).collect()}
    for r in patients.approx_distinct_patients_by_age(spark, sf01).collect():
        assert abs(r.approx_unique_patients - ex[r.age]) <= 0.05 * max(ex[r.age], 1)


def test_quantile_rank_condition(spark, sf01):
    stays = [r[0] for r in bronze(spark, sf01).select(whole_number("time_in_hospital")).collect()
             if r[0] is not None]
    n = len(stays)
    for r in patients.approx_stay_quantiles(spark, sf01).collect():
        below = sum(1 for s in stays if s < r.stay_days)
        at_or_below = sum(1 for s in stays if s <= r.stay_days)
        assert r.stay_days in stays
        assert below <= r.p * n + 0.01 * n and at_or_below >= r.p * n - 0.01 * n
