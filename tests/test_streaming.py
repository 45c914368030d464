"""Streaming jobs over small landing files built here, with a stop and restart."""

import datetime as dt
import os

import pytest
from helpers import bag, rows_of
from wardflow.operators import deliveries, summaries
from wardflow.operators.cleaning import null_token_scrub
from wardflow.operators.quality import utc_date
from wardflow.plans import incremental
from wardflow.streaming import jobs

from pyspark.sql import functions as F

BASE = dt.datetime(2026, 2, 1, 1, 0, tzinfo=dt.timezone.utc)


def _landed(spark):
    recs = []
    for i in range(60):
        recs.append({"encounter_id": str(i % 23), "age": ["[60-70)", None, "?", " [0-10)"][i % 4],
                     "readmitted": ["NO", "<30", None, ">30", " no "][i % 5],
                     "source_file": f"landing/site_0001/encounters_202601{(i % 9) + 1:02d}.csv",
                     "landed_at": BASE + dt.timedelta(days=i // 10, hours=i % 3)})
    return rows_of(spark, recs)


def _stage(df, landing, parts):
    ordered = df.orderBy("landed_at").collect()
    chunk = len(ordered) // 4 + 1
    spark = df.sparkSession
    for p in parts:
        rows = ordered[p * chunk:(p + 1) * chunk]
        spark.createDataFrame(rows, df.schema).coalesce(1).write.parquet(os.path.join(landing, f"p{p}"))


def _run(spark, tmp_path, start):
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    df = _landed(spark)
    for parts in ((0, 1), (2, 3)):
        _stage(df, landing, parts)
        start(jobs.landed_stream(spark, os.path.join(landing, "*"), files_per_batch=1), out, ckpt).awaitTermination()
    return df, out


def test_bronze_append_exactly_once(spark, tmp_path):
    df, out = _run(spark, tmp_path, jobs.bronze_append)
    assert bag(spark.read.parquet(out).collect()) == bag(null_token_scrub(df).collect())


def test_readmission_by_age_stream(spark, tmp_path):
    df, out = _run(spark, tmp_path, jobs.readmission_by_age)
    got = jobs.read_latest_snapshot(spark, out, jobs.READMISSION_BY_AGE_SCHEMA)
    want = summaries.readmission_by(null_token_scrub(df), "age")
    assert bag(got.collect()) == bag(want.collect())


def test_daily_arrivals_stream(spark, tmp_path):
    df, out = _run(spark, tmp_path, jobs.daily_arrivals)
    got = jobs.read_latest_snapshot(spark, out, jobs.DAILY_ARRIVALS_SCHEMA)
    want = df.groupBy(utc_date("landed_at").alias("d")).agg(
        F.count_distinct("source_file"), F.count_distinct("source_file", "landed_at"), F.count("*"))
    assert bag(got.collect()) == bag(want.collect())


def test_upsert_stream(spark, tmp_path):
    df, out = _run(spark, tmp_path, jobs.upsert_current)
    got = incremental.read_current(spark, out)
    assert bag(got.collect()) == bag(deliveries.encounter_upsert(null_token_scrub(df)).collect())


@pytest.mark.parametrize("start", [jobs.upsert_current, jobs.daily_arrivals, jobs.readmission_by_age])
def test_small_files_share_a_batch(spark, tmp_path, start):
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    _landed(spark).repartition(7).write.parquet(os.path.join(landing, "p0"))
    start(jobs.landed_stream(spark, os.path.join(landing, "*")), out, ckpt).awaitTermination()
    assert len(incremental.list_commits(spark, out)) == 1
