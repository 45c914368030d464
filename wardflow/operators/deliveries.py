"""Deliveries: late files, redelivered encounters and the latest-wins merge.

A delivery is one ``(source_file, landed_at)`` pair: a file sent again under
the same name with a later landing time is a new delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.enrich import join_stored
from wardflow.operators.quality import utc_date
from wardflow.schema import BRONZE_COLUMNS, SOURCE_COLUMNS
from wardflow.sources.tables import stored

FILE_DATE_PATTERN = r"([0-9]{8})\.csv\z"


def late_file_arrivals(bronze: DataFrame, min_days_late: int = 2) -> DataFrame:
    """Deliveries whose UTC landing date is at least ``min_days_late`` days after the file's date."""
    per = bronze.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("n_rows"))
    file_date = F.try_to_date(F.regexp_extract("source_file", FILE_DATE_PATTERN, 1), "yyyyMMdd")
    per = per.select("source_file", "landed_at",
                     F.when(F.col("source_file").rlike(FILE_DATE_PATTERN), file_date)
                     .alias("file_date"), "n_rows")
    per = per.withColumn("days_late", F.datediff(utc_date("landed_at"), F.col("file_date")).cast("int"))
    return per.where(F.col("days_late") >= min_days_late).select(
        "source_file", "landed_at", "file_date", "days_late", "n_rows")


def _version(cols: tuple[str, ...] = SOURCE_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def redelivered_encounters(bronze: DataFrame) -> DataFrame:
    """Encounter ids found in two or more deliveries, with their number of distinct versions.

    Two separate groupings (deliveries per id, versions per id) avoid planning
    two distinct aggregates together, which would multiply the input rows.
    """
    rows = bronze.where(F.col("encounter_id").isNotNull())
    deliveries = rows.select("encounter_id", "source_file", "landed_at").distinct()
    per_id = deliveries.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).where(F.col("n_deliveries") >= 2)
    # Only ids that came again have their values compared.
    again = rows.join(per_id.select("encounter_id"), "encounter_id", "left_semi")
    versions = (again.select(*SOURCE_COLUMNS).distinct()
                .groupBy("encounter_id").agg(F.count(F.lit(1)).alias("n_versions")))
    out = per_id.join(versions, "encounter_id", "inner")
    return out.select("encounter_id", "n_deliveries", "n_versions", "first_landed_at",
                      "last_landed_at")


def repeated_at_once(rows: DataFrame) -> DataFrame:
    """Ids that have several rows of one landing time, as ``__id``: the only ones whose latest rows can disagree."""
    return (rows.groupBy("encounter_id", "landed_at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select(F.col("encounter_id").alias("__id")).distinct())


def latest_versions(bronze: DataFrame) -> DataFrame:
    """Per encounter id, its rows at the greatest landing time, reduced to one aggregate row.

    ``hi`` is the greatest (landed_at, version, source_file) and ``lo`` orders by
    landing time descending then version ascending; both come from one
    partially aggregated grouping, so an id holding a third of all rows still
    costs one row per task in the shuffle.  The latest rows agree exactly when
    ``hi`` and ``lo`` carry the same version.  Ids without several rows of one
    landing time have no ``lo``, so that most rows are held and sent only once.
    """
    rows = bronze.where(F.col("encounter_id").isNotNull())
    rows = join_stored(rows, repeated_at_once(rows), F.col("encounter_id") == F.col("__id"))
    neg_ts = -F.unix_micros("landed_at")
    agg = rows.groupBy("encounter_id").agg(
        F.max(F.struct(F.col("landed_at").alias("t"), _version().alias("v"),
                       F.col("source_file").alias("f"))).alias("hi"),
        F.min(F.when(F.col("__id").isNotNull(), F.struct(neg_ts.alias("t"), _version().alias("v")))).alias("lo"))
    return agg.select("encounter_id", "hi", "lo",
                      (F.col("lo").isNull() | F.col("hi.v").eqNullSafe(F.col("lo.v"))).alias("agree"))


def latest_landings(bronze: DataFrame) -> DataFrame:
    """Per encounter id (``__id``) its greatest landing time ``__t`` and how many rows it has then, ``__n``."""
    at = bronze.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    return at.groupBy(F.col("encounter_id").alias("__id")).agg(
        F.max("landed_at").alias("__t"), F.coalesce(F.max_by("n", "landed_at"), F.max("n")).alias("__n"))


def rows_at(bronze: DataFrame, landings: DataFrame) -> DataFrame:
    """The rows of the encounters in ``landings`` (see :func:`latest_landings`) that landed at their greatest time."""
    latest = F.coalesce(F.col("landed_at") >= F.col("__t"), F.col("__t").isNull())
    return bronze.join(landings, (F.col("encounter_id") == F.col("__id")) & latest, "left_semi").select(*BRONZE_COLUMNS)


def landed_once(bronze: DataFrame) -> DataFrame:
    """The latest row of each encounter id that has only one: nearly all of the current table.

    Tasks hold ids and landing times in memory and let the wide rows pass by them, which needs no sorting.
    """
    return rows_at(bronze, latest_landings(bronze).where("__n = 1").hint("shuffle_hash"))


def landed_together(bronze: DataFrame) -> DataFrame:
    """The distinct latest rows of the encounter ids that have several: they may disagree."""
    return rows_at(bronze, stored(latest_landings(bronze).where("__n > 1"), "landed_together")).distinct()


def agreed_rows(together: DataFrame) -> DataFrame:
    """One row for each id in ``together`` whose rows are one version, from the greatest of their files."""
    agg = latest_versions(together).where("agree")
    return agg.select(*[F.col(f"hi.v.{c}").alias(c) for c in SOURCE_COLUMNS],
                      F.col("hi.f").alias("source_file"), F.col("hi.t").alias("landed_at"))


def disagreeing_rows(together: DataFrame) -> DataFrame:
    """All rows of the ids in ``together`` whose rows are several versions."""
    versions = together.select(*SOURCE_COLUMNS).distinct().groupBy("encounter_id").agg(F.count(F.lit(1)).alias("n"))
    return join_stored(together, versions.where("n > 1").select("encounter_id"), "encounter_id", "left_semi").select(*BRONZE_COLUMNS)


def encounter_upsert(bronze: DataFrame) -> DataFrame:
    """Current table: one row per encounter id from its latest delivery.

    Ids whose latest rows disagree are left out (see :func:`upsert_conflicts`);
    when the latest rows differ only in source_file the greatest one is kept.
    """
    return landed_once(bronze).unionByName(agreed_rows(landed_together(bronze)))


def upsert_conflicts(bronze: DataFrame) -> DataFrame:
    """Quarantine: the distinct latest rows of ids whose latest rows disagree."""
    return disagreeing_rows(landed_together(bronze))
