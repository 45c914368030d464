"""Reading landed files from disk: CSV scan, line counts, lines of lookup files."""

import csv
import os
import random

from wardflow.operators.cleaning import snake_case_columns
from wardflow.schema import SENDER_HEADER, SOURCE_COLUMNS
from wardflow.sources.extracts import csv_extract_ingest
from wardflow.sources.files import count_data_lines, csv_scan_strings, file_lines

import pytest


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_csv_scan_keeps_short_drops_long(spark, tmp_path):
    d = tmp_path / "raw"
    d.mkdir()
    _write(d / "a.csv", 'a,b,c\n1,x,y\n2,x\n3,x,y,z\n\n4,"p,q","r""s"\n5,x,y,\n6, ?,""\n')
    df = csv_scan_strings(spark, str(d))
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("1", "x", "y"), ("2", "x", None), ("4", "p,q", 'r"s'), ("6", " ?", None)]
    counts = count_data_lines(spark, str(d)).collect()
    assert [r.rows_in_file for r in counts] == [7]


def test_stray_quotes_do_not_hide_fields(spark, tmp_path):
    _write(tmp_path / "a.csv", '"a, b",c\n5" x,6" y,z\n5" x,6" y\n"1,2",3\n"1,2",3,4\n')
    assert sorted(map(tuple, csv_scan_strings(spark, str(tmp_path)).collect())) == [("1,2", "3"), ('5" x', '6" y')]


def test_split_files_equal_the_csv_module(spark, tmp_path):
    """Fields with quotes, commas and line breaks, all made up, in a file that many tasks read."""
    rnd = random.Random(1)
    header = [*SENDER_HEADER]
    with open(tmp_path / "a.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(header)
        for i in range(300):
            out.writerow([f"e{i}", *["".join(rnd.choices('ab",\n ', k=rnd.randrange(6))) + "." for _ in range(rnd.choice([49, 49, 20, 51]))]])
    with open(tmp_path / "a.csv", newline="") as f:
        want = [tuple(r + [None] * (50 - len(r))) for r in list(csv.reader(f))[1:] if len(r) <= 50]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        lines = file_lines(spark, str(tmp_path)).persist()
        numbers = [r["line_no"] for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert numbers == list(range(1, len(numbers) + 1))
    got = csv_extract_ingest(lines).orderBy("line_no").select(*SOURCE_COLUMNS).collect()
    assert list(map(tuple, got)) == want


def test_snake_case_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`glyburide-metformin` int, diabetesMed int, `a b/c` int")
    assert snake_case_columns(df).columns == ["glyburide_metformin", "diabetesmed", "a_b_c"]
    with pytest.raises(ValueError):
        snake_case_columns(spark.createDataFrame([(1, 2)], "`a-b` int, a_b int"))
