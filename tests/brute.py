"""Plain-Python restatements of the file parsers, for brute-force comparison.

They read the collected lines of a small table with Python's csv module, so
they share no code with the Spark jobs.
"""

from __future__ import annotations

import csv

NULLS = {"", "NA", "N/A", "n/a", "NaN", "-NaN", "nan", "-nan", "null", "NULL", "None", "<NA>",
         "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def by_file(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: [t for _, t in sorted(ls)] for f, ls in files.items()}


def lookup_rows(lines_rows):
    """(file_name, block, key_name, id, description) of stacked lookup files."""
    out = []
    for f, lines in by_file(lines_rows).items():
        block, header, prev_sep = 0, None, True
        for text in lines:
            text = text[:-1] if text.endswith("\r") else text
            sep = text.strip() in ("", ",")
            if sep:
                prev_sep = True
                continue
            if prev_sep:
                block, header, prev_sep = block + 1, None, False
            rec = next(csv.reader([text]))
            if header is None:
                header = rec[0]
                continue
            rec = (rec + [None, None])[:2]
            ident, desc = (None if v is None or v in NULLS else v for v in rec)
            out.append((f, block, header, ident, desc))
    return out


def extract_records(lines_rows):
    """Per file: header names and [(first line_no, fields)] of non-blank records."""
    out = {}
    for f, lines in by_file(lines_rows).items():
        # Physical lines end at a line feed only; a lone carriage return
        # inside a quoted value stays part of the value.
        reader = csv.reader([(t[:-1] if t.endswith("\r") else t) + "\n" for t in lines])
        recs, line_no = [], 1
        for rec in reader:
            start, line_no = line_no, reader.line_num + 1
            if len(rec) == 1 and rec[0].strip(" \t") == "" or not rec:
                continue
            recs.append((start, rec))
        out[f] = (recs[0][1], recs[1:], len(lines))
    return out
