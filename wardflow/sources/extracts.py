"""Loading raw extract files (as physical lines) into the all-string layout.

The header of each file names its columns as the sender wrote them; they are
mapped to table names by snake-casing.  Records with more fields than the
header are rejected, shorter ones are padded with NULL, blank lines are
skipped, and placeholder tokens become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import null_if_token
from wardflow.operators.enrich import join_stored
from wardflow.schema import OPTIONAL_COLUMNS, REQUIRED_COLUMNS, SENDER_HEADER, SOURCE_COLUMNS
from wardflow.sources.lines import csv_records, file_headers, line_counts, no_cr

_SENDER = dict(zip(SOURCE_COLUMNS, SENDER_HEADER))


def sender_name(column: str) -> str:
    """The sender's header spelling of a table column."""
    return _SENDER[column]


def snake_case(c):
    """Space, hyphen and slash to underscore, then lower case (camel case not split)."""
    return F.lower(F.regexp_replace(c, "[ /-]", "_"))


def column_name_normalize(lines: DataFrame) -> DataFrame:
    """One row per (file, header position): the name as written and its snake-case form."""
    heads = file_headers(lines)
    return heads.select("file_name", F.posexplode("header_names").alias("pos", "raw_name")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
        snake_case(F.col("raw_name")).alias("clean_name"))


def extract_header_check(lines: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS,
                         optional: tuple[str, ...] = OPTIONAL_COLUMNS) -> DataFrame:
    """Each file's header against the expected columns (sender spelling, exact match)."""
    order = [sender_name(c) for c in SOURCE_COLUMNS]
    req = [sender_name(c) for c in SOURCE_COLUMNS if c in required]
    opt = [sender_name(c) for c in SOURCE_COLUMNS if c in optional]
    heads = file_headers(lines)
    h = F.col("header_names")

    def absent(names):
        arr = F.array(*[F.lit(n) for n in names])
        return F.filter(arr, lambda x: ~F.array_contains(h, x))

    known = F.array(*[F.lit(n) for n in order])
    return heads.select(
        "file_name", F.col("header_fields").cast("int").alias("n_columns"),
        absent(req).alias("missing_required"), absent(opt).alias("missing_optional"),
        F.filter(h, lambda x: ~F.array_contains(known, x)).alias("unknown"),
        (F.size(absent(req)) == 0).alias("usable"))


def _field_index(heads: DataFrame) -> DataFrame:
    """Per file, the 1-based header position of each table column (NULL when absent)."""
    clean = F.transform("header_names", lambda n: snake_case(n))
    return heads.select("file_name", "header_fields", *[
        F.nullif(F.array_position(clean, F.lit(c)), F.lit(0)).cast("int").alias(f"__i_{c}")
        for c in SOURCE_COLUMNS])


def csv_extract_ingest(lines: DataFrame) -> DataFrame:
    """Loaded rows of every file: ``file_name, line_no`` then the 50 source columns.

    Fields split with CSV quoting (``from_csv``) on records already vetted for
    their field count; columns a file's header lacks are NULL.
    """
    heads = file_headers(lines)
    # Widest header: one scalar from the (one row per file) header table.
    width = heads.agg(F.max("header_fields")).first()[0] or len(SOURCE_COLUMNS)
    idx = _field_index(heads)
    recs = csv_records(lines).where((F.col("line_no") > 1) & ~F.col("blank"))
    recs = join_stored(recs, idx, ["file_name"], how="inner")
    recs = recs.where(F.col("n_fields") <= F.col("header_fields"))
    ddl = ", ".join(f"f{i} string" for i in range(width))
    # Parse once into an array in its own projection; the per-column picks
    # below then index that array instead of re-parsing the record.
    parsed = recs.select(
        "file_name", "line_no", *[F.col(f"__i_{c}") for c in SOURCE_COLUMNS],
        F.from_csv("text", ddl, {"escape": '"', "mode": "PERMISSIVE"}).alias("__p"))
    parsed = parsed.select(
        "file_name", "line_no", *[F.col(f"__i_{c}") for c in SOURCE_COLUMNS],
        F.array(*[F.col(f"__p.f{i}") for i in range(width)]).alias("__fields"))
    return parsed.select("file_name", F.col("line_no").cast("bigint"), *[
        null_if_token(F.element_at("__fields", F.col(f"__i_{c}"))).alias(c)
        for c in SOURCE_COLUMNS])


def ingestion_audit(lines: DataFrame) -> DataFrame:
    """Per file: rows loaded, header columns, physical data lines, estimated rejects, names."""
    loaded = csv_extract_ingest(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    heads = file_headers(lines)
    counts = line_counts(lines)
    out = heads.join(counts, "file_name", "left").join(loaded, "file_name", "left")
    rows_loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name", rows_loaded.alias("rows_loaded"),
        F.col("header_fields").cast("bigint").alias("columns_loaded"),
        F.col("rows_in_file").cast("bigint"),
        F.greatest(F.col("rows_in_file") - rows_loaded, F.lit(0)).cast("bigint")
        .alias("rows_rejected_estimated"),
        F.col("header_names").alias("column_names"))


__all__ = ["column_name_normalize", "csv_extract_ingest", "extract_header_check",
           "ingestion_audit", "no_cr"]
