"""The size of the batches in which rows go to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: A batch is closed once it holds so many bytes, so long texts don't pile up in memory.
BATCH_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches by ``BATCH_BYTES``; a smaller number of bytes that is set already stays.

    Spark's own bound counts rows, ten thousand of them however long their texts are.
    Results don't depend on it.
    """
    known = (spark.conf.get(_SETTING, None) or "").lower().rstrip("b")
    if not known.isdigit() or int(known) > BATCH_BYTES:
        spark.conf.set(_SETTING, str(BATCH_BYTES))
