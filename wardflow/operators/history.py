"""What was known about each encounter at any time.

An encounter's state at an instant is the version in its latest rows up to then; while these disagree it has
none.  Deliveries are reduced to events: one for each encounter and landing time, with the version
that landed or the mark that several did.  Events merge in any order, so late deliveries need no special care, and
an encounter that comes with every delivery adds one row for each, whatever the number of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.parse import readmitted_30d, readmitted_any
from wardflow.operators.quality import utc_date
from wardflow.schema import SOURCE_COLUMNS
from wardflow.sources.tables import stored


def _merged(rows: DataFrame) -> DataFrame:
    """Events from rows with ``encounter_id``, ``landed_at``, ``version`` and ``agree``."""
    found = rows.groupBy("encounter_id", "landed_at").agg(
        F.min("version").alias("version"), (F.min("agree") & F.min("version").eqNullSafe(F.max("version"))).alias("agree"))
    return found.select("encounter_id", "landed_at", F.when(F.col("agree"), F.col("version")).alias("version"), "agree")


def delivery_events(bronze: DataFrame) -> DataFrame:
    """One event for each encounter id and landing time: the ``version`` that landed, NULL if rows disagree (``agree`` is false).

    Most ids have one row of a landing time, which is an event as it stands: only the others are grouped.
    """
    version = F.struct(*[F.col(c) for c in SOURCE_COLUMNS]).alias("version")
    rows = bronze.where("encounter_id IS NOT NULL").select("encounter_id", "landed_at", version, F.lit(True).alias("agree"))
    again = stored(rows.groupBy("encounter_id", "landed_at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select(F.col("encounter_id").alias("_id"), F.col("landed_at").alias("_at")), "landed_again")
    same = (F.col("encounter_id") == F.col("_id")) & F.col("landed_at").eqNullSafe(F.col("_at"))
    return rows.join(again, same, "left_anti").unionByName(_merged(rows.join(again, same, "left_semi")))


def merge_events(events: DataFrame) -> DataFrame:
    """Events of several loads as one set; loads may have brought rows of the same landing time."""
    return _merged(events)


def encounter_history(events: DataFrame) -> DataFrame:
    """Each encounter's versions with the time span in which each was current.

    Spans are as long as can be: a delivery that changes nothing starts none, rows that disagree end one.
    ``valid_to`` is exclusive, and NULL for what is current still.
    """
    timeline = Window.partitionBy("encounter_id").orderBy("landed_at")
    changes = (events.withColumn("_first", F.row_number().over(timeline) == 1)
               .withColumn("_before", F.lag("version").over(timeline))
               .where(F.col("_first") | ~F.col("version").eqNullSafe(F.col("_before"))))
    spans = changes.withColumn("valid_to", F.lead("landed_at").over(timeline)).where("agree")
    # The id is the one that rows are dealt by, so that later steps by encounter needn't shuffle them again.
    source = [F.col("encounter_id") if c == "encounter_id" else F.col(f"version.{c}") for c in SOURCE_COLUMNS]
    return spans.select(*source, F.col("landed_at").alias("valid_from"), "valid_to")


def readmission_restatement(history: DataFrame, landing_dates: DataFrame) -> DataFrame:
    """Readmission rates as known at the end of each landing day (UTC), and what changed since the landing day before.

    ``landing_dates`` has one ``landing_date`` for each day on which anything landed.  A version counts on the day that it
    appears and is taken back on the day that it ends, so running sums over days give all totals: no
    encounter is repeated for every day.
    """
    timeline = Window.partitionBy("encounter_id").orderBy("valid_from")
    # A version that didn't last until midnight was never known at a day's end.
    days = (history.select("encounter_id", "valid_from", F.struct(*SOURCE_COLUMNS).alias("version"),
                           utc_date("valid_from").alias("first_day"), utc_date("valid_to").alias("end_day"),
                           readmitted_any("readmitted").cast("long").alias("any"), readmitted_30d("readmitted").cast("long").alias("early"))
            .where("end_day IS NULL OR first_day < end_day")
            .withColumn("follows", F.coalesce(F.lag("end_day").over(timeline) == F.col("first_day"), F.lit(False)))
            .withColumn("same", F.lag("version").over(timeline).eqNullSafe(F.col("version")))
            .withColumn("followed", F.coalesce(F.lead("first_day").over(timeline) == F.col("end_day"), F.lit(False))))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    starts = F.struct(F.col("first_day").alias("landing_date"), one.alias("n"), F.col("any"), F.col("early"),
                      (~F.col("follows")).cast("long").alias("added"), (F.col("follows") & ~F.col("same")).cast("long").alias("changed"),
                      none.alias("removed"))
    ends = F.struct(F.col("end_day").alias("landing_date"), (-one).alias("n"), (-F.col("any")).alias("any"), (-F.col("early")).alias("early"),
                    none.alias("added"), none.alias("changed"), (~F.col("followed")).cast("long").alias("removed"))
    steps = (days.select(F.inline(F.array(starts, ends))).where("landing_date IS NOT NULL").groupBy("landing_date")
             .agg(*[F.sum(c).alias(c) for c in ("n", "any", "early", "added", "changed", "removed")]))
    so_far = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    total = landing_dates.join(steps, "landing_date", "left").na.fill(0).select(
        "landing_date", *[F.sum(c).over(so_far).alias(c) for c in ("n", "any", "early")], "added", "changed", "removed")
    return total.select("landing_date", F.col("n").alias("n_encounters"), F.col("added").alias("n_added"), F.col("changed").alias("n_changed"),
                        F.col("removed").alias("n_removed"), F.try_divide("any", "n").alias("readmission_rate_any"),
                        F.try_divide("early", "n").alias("readmission_rate_30d"))
