"""CSV records rebuilt from physical lines, checked against Python's csv module."""

import csv
import io
import random

from pyspark.sql import functions as F

from wardflow.sources import extracts, lines
from wardflow.sources.tables import read_table


def _lines(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, text) for f, ls in files.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


RAGGED = ["a,b,c", "1,x,y", "2,x", "3,x,y,z", "", '4,"p,q","r""s"', "5,x,y,", '6, ?,""']


def test_ragged_file_load_rules(spark):
    df = _lines(spark, {"f.csv": RAGGED})
    audit = extracts.ingestion_audit(df).first()
    assert (audit.rows_loaded, audit.rows_in_file, audit.rows_rejected_estimated) == (4, 7, 3)
    loaded = extracts.csv_extract_ingest(
        _lines(spark, {"f.csv": ["encounter_id,patient_nbr,race"] + RAGGED[1:]}))
    got = {r.line_no: (r.encounter_id, r.patient_nbr, r.race) for r in loaded.collect()}
    assert got == {2: ("1", "x", "y"), 3: ("2", "x", None), 6: ("4", "p,q", 'r"s'), 8: ("6", " ?", None)}
    bad = lines.malformed_records(df).orderBy("line_no").collect()
    assert [(r.line_no, r.n_fields, r.header_fields, r.raw) for r in bad] == [
        (4, 4, 3, "3,x,y,z"), (7, 4, 3, "5,x,y,")]


def test_quoted_line_break_joins_lines(spark):
    df = _lines(spark, {"g.csv": ["a,b", '1,"two\r', 'lines, here",3', "4,5\r"]})
    recs = lines.csv_records(df).where(F.col("line_no") > 1).orderBy("line_no").collect()
    assert [(r.line_no, r.n_lines, r.n_fields, r.text) for r in recs] == [
        (2, 2, 3, '1,"two\nlines, here",3'), (4, 1, 2, "4,5")]


def test_small_blocks_give_same_running_values(spark):
    df = _lines(spark, {"h.csv": ["a,b"] + ['"x', 'y",1', "2,3"] * 40})
    base = df.select("file_name", "line_no", F.length("line").alias("v"))
    big = lines.running_per_file(base, "v", "r").collect()
    small = lines.running_per_file(base, "v", "r", block_lines=7).collect()
    assert sorted(big) == sorted(small)


def _python_records(text: str):
    """Records by Python's csv module, with the first physical line of each."""
    out, line_no = [], 1
    reader = csv.reader(io.StringIO(text, newline=""))
    for rec in reader:
        start = line_no
        line_no = reader.line_num + 1
        out.append((start, rec))
    return out


def test_field_counts_match_python_csv(spark, sf01):
    el = read_table(spark, sf01, "extract_lines")
    ours = {(r.file_name, r.line_no): r.n_fields
            for r in lines.csv_records(el).where(~F.col("blank")).collect()}
    by_file = {}
    for r in el.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line.rstrip("\r")))
    theirs = {}
    for f, ls in by_file.items():
        text = "\n".join(t for _, t in sorted(ls))
        for start, rec in _python_records(text):
            if rec and not (len(rec) == 1 and rec[0].strip(" \t") == ""):
                theirs[(f, start)] = len(rec)
    assert ours == theirs


def test_header_check_and_names(spark):
    df = _lines(spark, {"x.csv": ["encounter_id,patient_nbr,Race,A1Cresult,glyburide-metformin\r"]})
    chk = extracts.extract_header_check(df).first()
    assert chk.n_columns == 5 and chk.usable is False
    assert "race" in chk.missing_required and chk.unknown == ["Race"]
    names = extracts.column_name_normalize(df).orderBy("position").collect()
    assert [r.clean_name for r in names] == ["encounter_id", "patient_nbr", "race", "a1cresult",
                                             "glyburide_metformin"]


def test_only_one_trailing_carriage_return_is_dropped(spark):
    df = _lines(spark, {"k.csv": ["a,b,c\r", '1,"x\r\r', 'y",2\r']})
    rec = lines.csv_records(df).where(F.col("line_no") == 2).first()
    assert rec.text == '1,"x\r\ny",2' and rec.n_fields == 3


def test_a_quote_inside_a_field_is_text(spark):
    df = _lines(spark, {"q.csv": ["encounter_id,patient_nbr,race", '1,5" pipe,x', "2,a,b", "3,a,b", "4,a,b"]})
    got = extracts.csv_extract_ingest(df).orderBy("line_no").collect()
    assert [(r.encounter_id, r.patient_nbr) for r in got] == [("1", '5" pipe'), ("2", "a"), ("3", "a"), ("4", "a")]


def test_stray_quotes_match_python_csv(spark):
    rnd = random.Random(7)
    files = {f"r{i}.csv": ["".join(rnd.choice('ab",, "') for _ in range(rnd.randrange(1, 12))) for _ in range(30)] + ['x"', '",z', '"']
             for i in range(40)}
    ours = {(r.file_name, r.line_no): r.n_fields for r in lines.csv_records(_lines(spark, files)).collect()}
    theirs = {(f, start): len(rec) for f, ls in files.items() for start, rec in _python_records("\n".join(ls))}
    assert ours == theirs
