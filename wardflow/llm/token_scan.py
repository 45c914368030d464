"""Token counts of documents in flat token files that have no index.

A flat file is nothing but token ids, one document after the other, each closed by an
end-of-document id.  Files are cut into blocks of equal size, whatever documents they
cut through.  Each block is searched for the end id in one vectorised comparison.  A running
maximum over the blocks' last separators then tells every block where the document that reaches into
it began, so blocks are read independently and a document may span any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.token_files import open_fs
from wardflow.sources.tables import run_dir

BLOCK_TOKENS = 1 << 20


def flat_files(spark: SparkSession, folder: str, suffix: str = ".bin") -> DataFrame:
    """The files of a folder: ``path`` and ``n_bytes``."""
    fs, local = open_fs(folder)
    found = [(f"{folder.rstrip('/')}/{x.base_name}", x.size) for x in fs.get_file_info(pafs.FileSelector(local))
             if x.is_file and x.base_name.endswith(suffix)]
    return spark.createDataFrame(found, "path string, n_bytes long")


def count_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Each document's ``path``, ``document`` (from 0 in its file), ``start``, ``n_tokens`` and ``closed``.

    ``files`` has ``path`` and ``n_bytes``.  ``n_tokens`` includes the end id.  Ids after the last separator
    form a document that isn't ``closed``.  Empty files have no documents; a file whose size isn't a
    whole number of ids is an error.  A task holds one block.
    """
    spark, width = files.sparkSession, np.dtype(dtype).itemsize
    blocks = files.where("n_bytes > 0").select("path", "n_bytes", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("n_bytes") - 1) / (width * block_tokens)).cast("int"))).alias("block"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, n_bytes, block in batch.itertuples(index=False):
                if n_bytes % width:
                    raise ValueError(f"{path}: {n_bytes} bytes aren't a whole number of ids")
                fs, local = open_fs(path)
                with fs.open_input_file(local) as file:
                    file.seek(int(block) * block_tokens * width)
                    ids = np.frombuffer(file.read(block_tokens * width), dtype)
                ends = np.flatnonzero(ids == end_id) + int(block) * block_tokens
                yield pd.DataFrame({"path": [path], "block": [block], "total": [n_bytes // width], "ends": [ends]})

    out = run_dir(spark, "token_scan")
    spread = blocks.repartition(max(1, blocks.count()))
    spread.mapInPandas(scan, "path string, block int, total long, ends array<long>").write.parquet(out)
    scanned = spark.read.parquet(out)

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # An empty block has no last separator, which the running maximum passes over.
    stitched = (scanned.select("path", "block", "total", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
                .withColumn("open_since", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
                .withColumn("documents_before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    ends = (scanned.select("path", "block", "ends").join(stitched, ["path", "block"])
            .select("path", "open_since", "documents_before", "ends", F.posexplode("ends").alias("i", "end")))
    start = F.when(F.col("i") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    closed = ends.select("path", (F.col("documents_before") + F.col("i")).alias("document"), start.alias("start"),
                         (F.col("end") + 1 - start).alias("n_tokens"), F.lit(True).alias("closed"))
    rest = (stitched.groupBy("path").agg(F.max("total").alias("total"), F.sum("n").alias("document"),
                                         F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"))
            .where("start < total").select("path", "document", "start", (F.col("total") - F.col("start")).alias("n_tokens"),
                                           F.lit(False).alias("closed")))
    return closed.unionByName(rest)
