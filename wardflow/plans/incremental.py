"""Restart-safe incremental loads and the latest-wins merge.

Both keep their state as a folder of immutable, numbered commits in a
caller-chosen location (a shared file system).  A commit is visible only
once its marker file exists; the marker is written last, by a Spark job
commit, so a run stopped at any point leaves either a whole commit or an
ignored leftover that the next run redoes.

* Bronze load: each commit holds the rows of the deliveries it loaded, so
  the record of loaded deliveries *is* the committed rows and can never
  disagree with them.
* Merge: each commit is the full merge state, the rows at each encounter's
  greatest landing time: one current row for an id whose latest rows agree,
  all distinct rows for one whose latest rows disagree.  Merging is associative and idempotent, so replaying a batch or
  merging in any order gives the same state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.cleaning import null_token_scrub
from wardflow.operators.deliveries import agreed_rows, disagreeing_rows, landed_once, landed_together
from wardflow.operators.history import delivery_events, merge_events
from wardflow.schema import BRONZE_COLUMNS, BRONZE_DDL

MARKER = "_SUCCESS"
DELIVERY = ["source_file", "landed_at"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_commits(spark: SparkSession, root: str) -> list[str]:
    """Committed sub-folders of ``root`` (those holding a marker), in name order."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
                out.append(st.getPath().toString())
    return sorted(out)


def _new_commit_name(commits: list[str]) -> str:
    """A name that sorts after all ``commits``, whatever the clock says."""
    last = max((int(os.path.basename(c)[1:].split("_")[0]) for c in commits), default=0)
    return f"c{last + 1:020d}_{uuid.uuid4().hex[:8]}"


def _written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written and read back: Spark then knows its size, and broadcasts it to wide rows if it is small."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The committed bronze rows (empty with the bronze schema when none)."""
    commits = list_commits(spark, bronze_dir)
    if not commits:
        return spark.createDataFrame([], BRONZE_DDL)
    return spark.read.schema(BRONZE_DDL).parquet(*commits)


def unloaded_rows(landed: DataFrame, bronze_dir: str) -> DataFrame:
    """The rows of ``landed`` whose delivery is not yet in bronze.

    The deliveries already loaded are read from the committed rows (two
    pruned columns), and new rows are found with a left-anti join on the
    delivery key, so lateness and arrival order do not matter.  Their list is
    written first, so that the landed rows needn't be shuffled to meet it.
    """
    done = read_bronze(landed.sparkSession, bronze_dir).select(*DELIVERY).distinct()
    return landed.join(_written(done, os.path.join(bronze_dir, f"_loaded_{uuid.uuid4().hex}")), DELIVERY, "left_anti")


def incremental_bronze_load(landed: DataFrame, bronze_dir: str) -> int:
    """Append every delivery of ``landed`` not yet in bronze; returns the deliveries loaded."""
    spark = landed.sparkSession
    fresh = unloaded_rows(landed, bronze_dir)
    new = fresh.select(*DELIVERY).distinct().count()
    if new == 0:
        return 0
    target = os.path.join(bronze_dir, _new_commit_name(list_commits(spark, bronze_dir)))
    null_token_scrub(fresh).select(*BRONZE_COLUMNS).write.mode("errorifexists").parquet(target)
    return new


def _touch(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows of the latest committed merge state (current rows and tied conflicts)."""
    return read_current(spark, state_dir).unionByName(read_conflicts(spark, state_dir))


def _state_part(spark: SparkSession, state_dir: str, part: str) -> DataFrame:
    commits = list_commits(spark, state_dir)
    if not commits:
        return spark.createDataFrame([], BRONZE_DDL)
    return spark.read.schema(BRONZE_DDL).parquet(os.path.join(commits[-1], part))


def read_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current table: one row per encounter id whose latest rows agree."""
    return _state_part(spark, state_dir, "current")


def read_conflicts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quarantine: latest rows of ids whose latest rows disagree."""
    return _state_part(spark, state_dir, "conflicts")


def merge_batch(batch: DataFrame, state_dir: str, batch_key: str | None = None) -> str:
    """Merge ``batch`` (bronze rows) into the state; returns the new commit's path.

    A commit holds ``current/`` and ``conflicts/`` and becomes visible when its
    marker is written after both.  With ``batch_key`` the commit is named after
    it, and a batch already committed under that key is skipped, so replays
    after a restart change nothing.
    """
    spark = batch.sparkSession
    commits = list_commits(spark, state_dir)
    if batch_key is not None:
        for c in commits:
            if os.path.basename(c).endswith(f"_b{batch_key}"):
                return c
    rows = (batch.where(F.col("encounter_id").isNotNull()).select(*BRONZE_COLUMNS)
            .unionByName(read_state(spark, state_dir).select(*BRONZE_COLUMNS)))
    name = _new_commit_name(commits) + (f"_b{batch_key}" if batch_key is not None else "")
    target = os.path.join(state_dir, name)
    # Only encounters with several latest rows need comparing; these rows are written once, for both parts.
    together = _written(landed_together(rows), os.path.join(target, "_together"))
    landed_once(rows).unionByName(agreed_rows(together)).write.mode("errorifexists").parquet(os.path.join(target, "current"))
    disagreeing_rows(together).write.mode("errorifexists").parquet(os.path.join(target, "conflicts"))
    _touch(spark, os.path.join(target, MARKER))
    return target


def append_events(batch: DataFrame, events_dir: str) -> None:
    """Add what ``batch`` (bronze rows) says about each encounter to an event store; only the new events are written.

    Loads may come in any order, and again: events merge when they are read.
    """
    commits = list_commits(batch.sparkSession, events_dir)
    delivery_events(batch).write.mode("errorifexists").parquet(os.path.join(events_dir, _new_commit_name(commits)))


def read_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """All committed events, one for each encounter and landing time."""
    commits = list_commits(spark, events_dir)
    if not commits:
        return delivery_events(spark.createDataFrame([], BRONZE_DDL))
    events = spark.read.parquet(*commits)
    return events if len(commits) == 1 else merge_events(events)
