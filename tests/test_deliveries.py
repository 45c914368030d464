"""Latest-wins merge, redeliveries and restart-safe loads, checked by brute force."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import T0, bag, rows_of
from wardflow.jobs.cleaning import bronze
from wardflow.operators import deliveries
from wardflow.operators.cleaning import null_token_scrub
from wardflow.plans import incremental
from wardflow.schema import BRONZE_COLUMNS, SOURCE_COLUMNS


def _brute_upsert(rows):
    """Latest-wins by plain Python over collected rows."""
    by_id = {}
    for r in rows:
        if r["encounter_id"] is not None:
            by_id.setdefault(r["encounter_id"], []).append(r)
    keep = []
    for rs in by_id.values():
        t = max(r["landed_at"] for r in rs)
        latest = [r for r in rs if r["landed_at"] == t]
        if len({tuple(r[c] for c in SOURCE_COLUMNS) for r in latest}) == 1:
            best = max(latest, key=lambda r: r["source_file"])
            keep.append(tuple(best[c] for c in BRONZE_COLUMNS))
    return keep


def test_upsert_matches_brute_force(spark, sf001):
    b = bronze(spark, sf001)
    assert bag(deliveries.encounter_upsert(b).collect()) == bag(_brute_upsert(b.collect()))


def test_upsert_ties_and_conflicts(spark):
    t1 = T0 + dt.timedelta(days=1)
    raw = rows_of(spark, [
        {"encounter_id": "a", "readmitted": "NO"},
        {"encounter_id": "a", "readmitted": "<30", "landed_at": t1},
        {"encounter_id": "b", "readmitted": "NO", "landed_at": t1, "source_file": "x"},
        {"encounter_id": "b", "readmitted": "NO", "landed_at": t1, "source_file": "y"},
        {"encounter_id": "c", "readmitted": "NO", "landed_at": t1},
        {"encounter_id": "c", "readmitted": ">30", "landed_at": t1},
        {"encounter_id": "?", "readmitted": "NO"}])
    b = null_token_scrub(raw)
    cur = {r.encounter_id: (r.readmitted, r.source_file) for r in deliveries.encounter_upsert(b).collect()}
    assert cur == {"a": ("<30", "landing/site_0001/encounters_20260101.csv"), "b": ("NO", "y")}
    q = deliveries.upsert_conflicts(b).collect()
    assert sorted(r.readmitted for r in q) == [">30", "NO"] and {r.encounter_id for r in q} == {"c"}


def test_merge_any_order_and_replay(spark, sf001, tmp_path):
    b = bronze(spark, sf001)
    cut = b.agg(F.expr("percentile_approx(unix_micros(landed_at), 0.5)")).first()[0]
    early = b.where(F.unix_micros("landed_at") < cut)
    late = b.where(F.unix_micros("landed_at") >= cut)
    fwd, back = str(tmp_path / "fwd"), str(tmp_path / "back")
    incremental.merge_batch(early, fwd, "0")
    incremental.merge_batch(late, fwd, "1")
    incremental.merge_batch(late, fwd, "1")
    incremental.merge_batch(late, back, "0")
    incremental.merge_batch(early, back, "1")
    incremental.merge_batch(early, back, "1b")
    want = bag(deliveries.encounter_upsert(b).collect())
    for d in (fwd, back):
        assert bag(incremental.read_current(spark, d).collect()) == want
    assert len(incremental.list_commits(spark, fwd)) == 2


def test_incremental_load_restart(spark, sf001, tmp_path):
    landed = spark.read.parquet(os.path.join(sf001, "encounters.parquet"))
    target = str(tmp_path / "bronze")
    cut = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    incremental.incremental_bronze_load(landed.where(F.col("landed_at") < F.lit(cut)), target)
    # A run stopped before its commit marker leaves a folder that readers ignore.
    leftover = os.path.join(target, "c99999999999999999999_stopped")
    null_token_scrub(landed).limit(5).write.parquet(leftover)
    os.remove(os.path.join(leftover, "_SUCCESS"))
    assert incremental.incremental_bronze_load(landed, target) > 0
    assert incremental.incremental_bronze_load(landed, target) == 0
    got = incremental.read_bronze(spark, target)
    assert bag(got.collect()) == bag(null_token_scrub(landed).collect())


def test_a_load_does_not_shuffle_landed_rows_to_find_new_ones(spark, tmp_path):
    b = str(tmp_path / "bronze")
    landed = rows_of(spark, [{}]).drop("encounter_id").crossJoin(
        spark.range(50000).select(F.sha2(F.col("id").cast("string"), 256).alias("encounter_id"))).select(*BRONZE_COLUMNS)
    later = landed.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
    assert incremental.incremental_bronze_load(landed, b) == 1
    was = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # less than the loaded rows, more than their one delivery
    try:
        fresh = incremental.unloaded_rows(landed.unionByName(later), b)
        assert fresh.count() == 50000
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", was)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_redelivered_counts(spark):
    t1 = T0 + dt.timedelta(days=3)
    raw = rows_of(spark, [
        {"encounter_id": "a", "readmitted": "NO"}, {"encounter_id": "a", "readmitted": "NO"},
        {"encounter_id": "a", "readmitted": "<30", "landed_at": t1},
        {"encounter_id": "b", "readmitted": "NO"}, {"encounter_id": "b", "readmitted": ">30"}])
    out = deliveries.redelivered_encounters(null_token_scrub(raw)).collect()
    assert [(r.encounter_id, r.n_deliveries, r.n_versions) for r in out] == [("a", 2, 2)]


def test_late_files(spark):
    raw = rows_of(spark, [
        {"source_file": "landing/site_0001/encounters_20260101.csv", "landed_at": T0},
        {"source_file": "landing/site_0001/encounters_20251230.csv", "landed_at": T0}])
    out = deliveries.late_file_arrivals(null_token_scrub(raw)).collect()
    assert [(r.source_file, r.days_late, r.n_rows) for r in out] == [
        ("landing/site_0001/encounters_20251230.csv", 3, 1)]


def test_merge_settles_conflict_with_later_delivery(spark, tmp_path):
    t1 = T0 + dt.timedelta(days=1)
    t2 = T0 + dt.timedelta(days=2)
    first = null_token_scrub(rows_of(spark, [{"encounter_id": "c", "readmitted": "NO", "landed_at": t1},
                                             {"encounter_id": "c", "readmitted": ">30", "landed_at": t1}]))
    later = null_token_scrub(rows_of(spark, [{"encounter_id": "c", "readmitted": "<30", "landed_at": t2}]))
    d = str(tmp_path / "s")
    incremental.merge_batch(first, d, "0")
    assert incremental.read_current(spark, d).count() == 0
    assert incremental.read_conflicts(spark, d).count() == 2
    incremental.merge_batch(later, d, "1")
    assert [r.readmitted for r in incremental.read_current(spark, d).collect()] == ["<30"]
    assert incremental.read_conflicts(spark, d).count() == 0


def test_commits_follow_each_other_when_the_clock_steps_back(spark, tmp_path, monkeypatch):
    d = str(tmp_path / "s")
    for i, day in enumerate((2, 1)):
        monkeypatch.setattr("time.time_ns", lambda i=i: 10**18 - i * 10**11)
        rows = rows_of(spark, [{"encounter_id": f"e{i}", "landed_at": T0 + dt.timedelta(days=day)}])
        incremental.merge_batch(null_token_scrub(rows), d, str(i))
    assert {r.encounter_id for r in incremental.read_current(spark, d).collect()} == {"e0", "e1"}


def test_every_tied_row_is_quarantined(spark, tmp_path):
    rows = null_token_scrub(rows_of(spark, [
        {"encounter_id": "c", "readmitted": r, "source_file": f} for r, f in (("NO", "x"), ("NO", "y"), (">30", "z"))]))
    d = str(tmp_path / "s")
    for replay in ("0", "1"):
        incremental.merge_batch(rows, d, replay)
        got = incremental.read_conflicts(spark, d).collect()
        assert sorted((r.readmitted, r.source_file) for r in got) == [(">30", "z"), ("NO", "x"), ("NO", "y")]
    assert bag(deliveries.upsert_conflicts(rows).collect()) == bag(got)


def test_a_file_name_without_a_real_date(spark):
    raw = rows_of(spark, [{"source_file": "landing/site_0001/encounters_20261399.csv"}])
    assert deliveries.late_file_arrivals(raw).collect() == []


def test_a_merge_keeps_no_rows_in_executor_memory(spark, tmp_path, monkeypatch):
    kept, frame = [], type(spark.range(1))
    for name in ("persist", "cache"):
        monkeypatch.setattr(frame, name, lambda self, *level, name=name, was=getattr(frame, name): kept.append(name) or was(self, *level))
    rows = null_token_scrub(rows_of(spark, [
        {"encounter_id": "a", "readmitted": "NO"}, {"encounter_id": "c", "readmitted": "NO"}, {"encounter_id": "c", "readmitted": ">30"}]))
    incremental.merge_batch(rows, str(tmp_path))
    assert [r.encounter_id for r in incremental.read_current(spark, str(tmp_path)).collect()] == ["a"]
    assert sorted(r.readmitted for r in incremental.read_conflicts(spark, str(tmp_path)).collect()) == [">30", "NO"]
    assert kept == []


def test_only_ids_repeated_at_one_landing_time_have_two_versions_compared(spark):
    rows = null_token_scrub(rows_of(spark, [
        {"encounter_id": "once"}, {"encounter_id": "later"}, {"encounter_id": "later", "landed_at": T0 + dt.timedelta(days=1)},
        {"encounter_id": "same"}, {"encounter_id": "same"}, {"encounter_id": "tied", "race": "Asian"}, {"encounter_id": "tied", "race": "Other"}]))
    found = {r.encounter_id: (r.lo is not None, r.agree) for r in deliveries.latest_versions(rows).collect()}
    assert found == {"once": (False, True), "later": (False, True), "same": (True, True), "tied": (True, False)}


def test_a_merge_does_not_sort_rows_that_landed_alone(spark):
    rows = null_token_scrub(rows_of(spark, [
        {"encounter_id": "a", "age": "[0-10)"}, {"encounter_id": "a", "age": "[10-20)", "landed_at": T0 + dt.timedelta(days=1)},
        {"encounter_id": "b"}, {"encounter_id": "tied", "race": "Asian"}, {"encounter_id": "tied", "race": "Other"}, {"encounter_id": None}]))
    alone = deliveries.landed_once(rows)
    assert sorted((r.encounter_id, r.age) for r in alone.collect()) == [("a", "[10-20)"), ("b", None)]
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
