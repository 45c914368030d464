"""Delivery jobs: late files, redeliveries, the current table and incremental bronze."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs import sql as S
from wardflow.jobs.cleaning import bronze
from wardflow.operators import deliveries
from wardflow.operators.quality import utc_date
from wardflow.plans import incremental
from wardflow.schema import SOURCE_COLUMNS
from wardflow.sources.tables import read_table, run_dir

_WITH = "WITH " + S.BRONZE + " "


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_file_arrivals(bronze(spark, tables_dir))


LATE_FILE_ARRIVALS_SQL = _WITH + (
    "SELECT source_file, landed_at, file_date, CAST(datediff('day', file_date, "
    "CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late, n_rows FROM ("
    "SELECT source_file, landed_at, CAST(strptime(regexp_extract(source_file, '([0-9]{8})\\.csv$', 1), "
    "'%Y%m%d') AS DATE) AS file_date, CAST(count(*) AS BIGINT) AS n_rows FROM bronze "
    "GROUP BY source_file, landed_at) WHERE datediff('day', file_date, "
    "CAST(timezone('UTC', landed_at) AS DATE)) > 1")


def redelivered_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.redelivered_encounters(bronze(spark, tables_dir))


_COLS = ", ".join(S.q(c) for c in SOURCE_COLUMNS)
REDELIVERED_ENCOUNTERS_SQL = _WITH + (
    "SELECT d.encounter_id, d.n_deliveries, v.n_versions, d.first_landed_at, d.last_landed_at FROM ("
    "SELECT encounter_id, CAST(count(*) AS BIGINT) AS n_deliveries, min(landed_at) AS first_landed_at, "
    "max(landed_at) AS last_landed_at FROM (SELECT DISTINCT encounter_id, source_file, landed_at "
    "FROM bronze WHERE encounter_id IS NOT NULL) GROUP BY encounter_id HAVING count(*) >= 2) d JOIN ("
    f"SELECT encounter_id, CAST(count(*) AS BIGINT) AS n_versions FROM (SELECT DISTINCT {_COLS} "
    "FROM bronze WHERE encounter_id IS NOT NULL) GROUP BY encounter_id) v USING (encounter_id)")


def landing_cutoffs(landed: DataFrame) -> list:
    """Month starts (UTC) spanning the landing times: the moments incremental runs happen."""
    bounds = landed.agg(F.min(utc_date("landed_at")), F.max(utc_date("landed_at"))).first()
    if bounds[0] is None:
        return []
    out, d = [], dt.date(bounds[0].year, bounds[0].month, 1)
    while d <= bounds[1]:
        d = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
        out.append(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))
    return out


def incremental_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load encounters into bronze in monthly runs (plus a rerun with nothing new).

    Each run sees the deliveries landed by its cut-off, as a scheduled load
    would; the final bronze must equal a one-shot scrub of all rows.
    """
    landed = read_table(spark, tables_dir, "encounters")
    target = os.path.join(run_dir(spark, "incremental_bronze_load"), "bronze")
    for cut in landing_cutoffs(landed):
        incremental.incremental_bronze_load(landed.where(F.col("landed_at") < F.lit(cut)), target)
    incremental.incremental_bronze_load(landed, target)
    incremental.incremental_bronze_load(landed, target)
    return incremental.read_bronze(spark, target)


INCREMENTAL_BRONZE_LOAD_SQL = "WITH " + S.BRONZE + f" SELECT {S.BRONZE_SELECT} FROM bronze"


def encounter_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed rows into a fresh merge target; return its current table.

    The commit holds the current table (the target later deliveries merge
    into) and the conflict quarantine next to it.
    """
    state_dir = os.path.join(run_dir(spark, "encounter_upsert"), "state")
    incremental.merge_batch(bronze(spark, tables_dir), state_dir, batch_key="0")
    return incremental.read_current(spark, state_dir)


ENCOUNTER_UPSERT_SQL = _WITH + (
    f"SELECT {_COLS}, max(source_file) AS source_file, landed_at FROM ("
    "SELECT b.* FROM bronze b JOIN (SELECT encounter_id, max(landed_at) AS t FROM bronze "
    "WHERE encounter_id IS NOT NULL GROUP BY encounter_id) m ON b.encounter_id = m.encounter_id "
    "AND b.landed_at = m.t) l WHERE encounter_id IN (SELECT encounter_id FROM (SELECT DISTINCT "
    f"{_COLS}, landed_at FROM (SELECT b.* FROM bronze b JOIN (SELECT encounter_id, "
    "max(landed_at) AS t FROM bronze WHERE encounter_id IS NOT NULL GROUP BY encounter_id) m ON "
    "b.encounter_id = m.encounter_id AND b.landed_at = m.t)) GROUP BY encounter_id HAVING count(*) = 1) "
    f"GROUP BY {_COLS}, landed_at")


def upsert_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the merge: latest rows of ids whose latest rows disagree.

    Every distinct tied row is kept, with the file that it came in.
    """
    state_dir = os.path.join(run_dir(spark, "upsert_conflicts"), "state")
    incremental.merge_batch(bronze(spark, tables_dir), state_dir, batch_key="0")
    return incremental.read_conflicts(spark, state_dir)


UPSERT_CONFLICTS_SQL = _WITH + (
    f"SELECT DISTINCT {_COLS}, source_file, landed_at FROM ("
    "SELECT b.* FROM bronze b JOIN (SELECT encounter_id, max(landed_at) AS t FROM bronze "
    "WHERE encounter_id IS NOT NULL GROUP BY encounter_id) m ON b.encounter_id = m.encounter_id "
    "AND b.landed_at = m.t) l WHERE encounter_id IN (SELECT encounter_id FROM (SELECT DISTINCT "
    f"{_COLS}, landed_at FROM (SELECT b.* FROM bronze b JOIN (SELECT encounter_id, "
    "max(landed_at) AS t FROM bronze WHERE encounter_id IS NOT NULL GROUP BY encounter_id) m ON "
    "b.encounter_id = m.encounter_id AND b.landed_at = m.t)) GROUP BY encounter_id HAVING count(*) > 1)")
