"""Reporting jobs against plain Python over the same rows.

Every figure here is worked out row by row, with none of the library's expressions but the cleaned values themselves.
"""

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from helpers import T0, rows_of
from pyspark.sql import functions as F
from wardflow.jobs.deliveries import encounter_upsert, upsert_conflicts
from wardflow.operators import cohorts, history
from wardflow.plans import incremental, release
from wardflow.schema import SOURCE_COLUMNS
from wardflow.sources.tables import run_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def timelines(rows):
    """For each encounter id: its landing times in order, each with the state from then on (None: rows disagree)."""
    landed = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["encounter_id"] is not None:
            landed[r["encounter_id"]][r["landed_at"]].add(tuple(r[c] for c in SOURCE_COLUMNS))
    return {i: [(t, next(iter(v)) if len(v) == 1 else None) for t, v in sorted(found.items())] for i, found in landed.items()}


def spans(rows):
    out = Counter()
    for line in timelines(rows).values():
        start, state = None, None
        for t, now in [*line, (None, None)]:
            if now != state or t is None:
                if state is not None:
                    out[(*state, start, t)] += 1
                start, state = t, now
    return out


def test_history_is_the_same_for_any_order_of_loads(spark):
    rnd = random.Random(1)
    records = [{"encounter_id": str(rnd.randrange(6)), "age": rnd.choice(["[0-10)", "[10-20)", None]),
                "landed_at": T0 + dt.timedelta(hours=rnd.randrange(12)), "source_file": f"f/{rnd.randrange(3)}/x.csv"} for _ in range(150)]
    want = spans([r.asDict() for r in rows_of(spark, records).collect()])
    for seed in range(3):
        random.Random(seed).shuffle(records)
        store = os.path.join(run_dir(spark, "test_history"), "events")
        assert history.encounter_history(incremental.read_events(spark, store)).count() == 0
        for part in (records[:40], records[40:90], records[30:]):  # some rows come twice
            incremental.append_events(rows_of(spark, part), store)
        assert Counter(map(tuple, history.encounter_history(incremental.read_events(spark, store)).collect())) == want


def test_small_groups_are_withheld(spark):
    made = [{"patient_nbr": str(i % n), "age": age} for age, n, rows in (("[0-10)", 10, 30), ("[10-20)", 9, 30), (None, 10, 10)) for i in range(rows)]
    made += [{"patient_nbr": None, "age": "[10-20)"}] * 5
    silver = rows_of(spark, made).withColumns({c: F.lit(None).cast("string") for c in {*release.RELEASED} - {"age", "time_in_hospital", "num_medications"}})
    got = release.deidentified_release(silver, b"sixteen bytes or more")
    assert Counter(r["age"] for r in got.collect()) == {"[0-10)": 30, None: 10}


def test_site_ratio(spark):
    made = [("a/s1/x.csv", "[0-10)", "250.1", "<30"), ("a/s1/x.csv", "[0-10)", "250", "NO"), ("a/s2/y.csv", "[0-10)", "250.9", " no "),
            ("a/s2/y.csv", None, None, ">30"), ("y.csv", None, None, "<30"), ("a/s2/y.csv", None, None, "maybe"), ("s3/y.csv", "[10-20)", "401", "NO")]
    rows = rows_of(spark, [dict(zip(("source_file", "age", "diag_1", "readmitted"), m)) for m in made])
    got = {r["site"]: tuple(round(x, 9) if x is not None else None for x in r[1:]) for r in cohorts.site_readmission_ratio(rows).collect()}
    third = 1 / 3
    assert got == {"s1": (2, 1, round(2 * third, 9), 1.5), "s2": (2, 0, round(third + 0.5, 9), 0.0), None: (2, 1, 0.5, 2.0)}


def test_history_groups_only_rows_that_landed_together(spark):
    rows = rows_of(spark, [{"encounter_id": "once"}, {"encounter_id": "same"}, {"encounter_id": "same"},
                           {"encounter_id": "tied", "race": "Asian"}, {"encounter_id": "tied", "race": "Other"}])
    events = history.delivery_events(rows)
    assert {r.encounter_id: (r.version is not None, r.agree) for r in events.collect()} == {
        "once": (True, True), "same": (True, True), "tied": (False, False)}
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Aggregate") and "LeftAnti" in plan
