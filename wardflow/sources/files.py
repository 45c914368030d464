"""Reading landed files from a file system (local, HDFS or object store).

* :func:`read_extract_csv` scans header CSV files with every column a string.
  Rows with more fields than the header are dropped, short rows are padded
  with NULL and blank lines skipped.  Spark's CSV modes cannot do this on
  their own (DROPMALFORMED also drops short rows, PERMISSIVE truncates long
  ones), so rows are read PERMISSIVE with the corrupt-record column and
  column pruning off, and a corrupt row is kept only when its number of fields
  fits the header.
* :func:`file_lines` turns text files into ``(file_name, line_no, line)`` rows,
  the input of the record and lookup parsers.  Files are split and read in parallel; line
  numbers follow from how many lines each split holds.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.cleaning import null_token_scrub, snake_case_columns
from wardflow.operators.enrich import join_stored
from wardflow.schema import BRONZE_DDL, SOURCE_COLUMNS
from wardflow.sources.lines import read_line
from wardflow.sources.tables import stored

CORRUPT = "_corrupt_record"


def files_by_header(spark: SparkSession, path: str, encoding: str = "utf-8") -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by the column names in their first line.

    The driver gets one line of each file.
    """
    lines = (spark.read.option("encoding", encoding).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
                     F.monotonically_increasing_id().alias("n")).where("at = 0"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "n").alias("header")).orderBy("file").collect():
        found.setdefault(tuple(next(csv.reader([row["header"].rstrip("\r")]), [""])), []).append(row["file"])
    return found


def read_extract_csv(spark: SparkSession, path: str | list[str], names: list[str],
                     encoding: str = "utf-8", multiline: bool = False) -> DataFrame:
    """All-string rows of header CSV files with the columns ``names``, placeholder tokens kept.

    ``multiline`` allows quoted line breaks; it reads each file in one task, so it is opt-in.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema)
           .options(header="true", escape='"', quote='"', mode="PERMISSIVE",
                    columnNameOfCorruptRecord=CORRUPT, columnPruning="false", encoding=encoding,
                    multiLine=str(multiline).lower(), ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false", nullValue="\u0000", emptyValue="")
           .csv(path))
    kept = raw.where(F.col(CORRUPT).isNull() | (read_line(F.col(CORRUPT))[1] < len(names)))
    return kept.select(*[F.col(f"`{n}`") for n in names])


def csv_scan_strings(spark: SparkSession, path: str, encoding: str = "utf-8", multiline: bool = False) -> DataFrame:
    """Bronze from CSV files: an all-string scan with snake-case names and placeholder tokens nulled.

    Every file is read by its own header, so files may order their columns
    differently or leave some out; those are NULL.
    """
    parts = [snake_case_columns(read_extract_csv(spark, files, list(names), encoding, multiline))
             for names, files in files_by_header(spark, path, encoding).items()]
    if not parts:
        return spark.createDataFrame([], BRONZE_DDL).select(*SOURCE_COLUMNS)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return null_token_scrub(rows, tuple(rows.columns))


def count_data_lines(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Physical lines per file under ``path``, less the header line."""
    text = spark.read.option("encoding", encoding).text(path).select(
        F.col("_metadata.file_path").alias("file_name"))
    return text.groupBy("file_name").agg((F.count(F.lit(1)) - 1).alias("rows_in_file"))


def file_lines(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """``(file_name, line_no, line)`` for every physical line of the files under ``path``.

    A file of any size is read by many tasks, each from its own byte position on.  A line's number is its place in
    its split plus the lines of the splits before, which are counted first.  A carriage return
    stays on its line, and a final line feed does not start an extra line.
    """
    text = spark.read.options(encoding=encoding, lineSep="\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("__at"),
        F.monotonically_increasing_id().alias("__n"), F.col("value").alias("line"))
    lines = stored(text, "file_lines")  # once, so that both passes see the same splits
    before = Window.partitionBy("file_name").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "__at").agg(F.count(F.lit(1)).alias("__lines"), F.min("__n").alias("__first"))
              .select("file_name", "__at", "__first", F.coalesce(F.sum("__lines").over(before), F.lit(0)).alias("__before")))
    return join_stored(lines, splits, ["file_name", "__at"], "inner").select(
        "file_name", (F.col("__before") + F.col("__n") - F.col("__first") + 1).alias("line_no"), "line")
