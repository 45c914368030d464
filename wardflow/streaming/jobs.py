"""Streaming bronze append, running summaries and the streaming merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.parse import readmitted_any
from wardflow.operators.cleaning import null_token_scrub
from wardflow.operators.quality import utc_date
from wardflow.plans import incremental
from wardflow.schema import BRONZE_COLUMNS, BRONZE_DDL


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, size_per_batch: int = 2**30) -> DataFrame:
    """Parquet files dropped into ``landing_dir``, oldest first, as a stream.

    A batch takes files up to ``size_per_batch`` bytes, or ``files_per_batch`` of them if that is given.  Each batch rewrites
    the merge state and every summary, so batches of single files would make the work grow with the square of the files.
    """
    limit = ("maxBytesPerTrigger", size_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(BRONZE_DDL).option(*limit).parquet(landing_dir)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer


def bronze_append(stream: DataFrame, bronze_dir: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Append scrubbed rows to a Parquet bronze table.

    The file sink records each batch's files in its own log, and readers of
    ``bronze_dir`` see only committed batches, so a restart is exactly-once.
    """
    out = null_token_scrub(stream).select(*BRONZE_COLUMNS)
    w = (out.writeStream.format("parquet").option("path", bronze_dir)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, once).start()


def _snapshot_writer(path: str):
    """foreachBatch sink writing the complete result of each batch as a new snapshot.

    Snapshots are named by batch id and marked when complete; a replayed batch
    rewrites its own snapshot only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))
    return write


def read_latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    commits = incremental.list_commits(spark, path)
    if not commits:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(commits[-1])


def readmission_by_age(stream: DataFrame, out_dir: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Running row count and readmitted count per raw age (NULL its own group).

    No watermark: late rows are never dropped.  The state is one row per
    distinct age value, held in the checkpoint's state store; each batch
    writes the complete summary.
    """
    rows = null_token_scrub(stream)
    agg = rows.groupBy("age").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.sum(readmitted_any("readmitted").cast("long")).alias("n_readmitted"))
    result = agg.select("age", "n_encounters",
                        (F.col("n_readmitted") / F.col("n_encounters")).alias("readmission_rate"))
    w = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_snapshot_writer(out_dir)))
    return _trigger(w, once).start()


READMISSION_BY_AGE_SCHEMA = "age string, n_encounters bigint, readmission_rate double"


def daily_arrivals(stream: DataFrame, out_dir: str, checkpoint: str,
                   once: bool = True) -> StreamingQuery:
    """Running per-delivery row counts; each batch writes per-day files, deliveries and rows.

    The state is one row per delivery (not per row), kept in the checkpoint.
    """
    per_delivery = stream.groupBy(utc_date("landed_at").alias("landing_date"), "source_file",
                                  "landed_at").agg(F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        day = batch.groupBy("landing_date").agg(
            F.count_distinct("source_file").alias("n_files"),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.sum("n_rows").alias("n_rows"))
        day.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id:012d}"))

    w = (per_delivery.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write))
    return _trigger(w, once).start()


DAILY_ARRIVALS_SCHEMA = "landing_date date, n_files bigint, n_deliveries bigint, n_rows bigint"


def upsert_current(stream: DataFrame, state_dir: str, checkpoint: str,
                   once: bool = True) -> StreamingQuery:
    """Merge each batch into the latest-wins state, keyed by the batch id.

    A batch replayed after a restart finds its commit and changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_batch(null_token_scrub(batch), state_dir, batch_key=str(batch_id))

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(w, once).start()
