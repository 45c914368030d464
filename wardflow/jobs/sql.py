"""Building blocks of the SQL statements of job results (DuckDB dialect).

They restate the cleaning rules independently of the Spark expressions, so a
test can compare a job with SQL run by another engine.
"""

from __future__ import annotations

from wardflow.functions.parse import DECIMAL_PATTERN, DIAG_RANGES, DIABETES_PREFIX
from wardflow.functions.text import NULL_TOKENS, WHITESPACE
from wardflow.schema import BRONZE_COLUMNS, SOURCE_COLUMNS


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def q(c: str) -> str:
    return '"' + c + '"'


TOKENS = ", ".join(lit(t) for t in NULL_TOKENS)
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"
AGE_RE = ("^\\[" + WS_CLASS + "*\\+?([0-9]+)" + WS_CLASS + "*-" + WS_CLASS + "*\\+?([0-9]+)"
          + WS_CLASS + "*\\)$")


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def null_if_token(x: str) -> str:
    return f"CASE WHEN {x} IN ({TOKENS}) THEN NULL ELSE {x} END"


BRONZE = ("bronze AS (SELECT " + ", ".join(f"{null_if_token(q(c))} AS {q(c)}" for c in SOURCE_COLUMNS)
          + ", source_file, landed_at FROM encounters)")

BRONZE_SELECT = ", ".join(q(c) for c in BRONZE_COLUMNS)


def decimal(x: str) -> str:
    return f"(CASE WHEN regexp_matches({strip(x)}, {lit(DECIMAL_PATTERN)}) THEN TRY_CAST({strip(x)} AS DOUBLE) END)"


def whole(x: str) -> str:
    d = decimal(x)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def age_low(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, {lit(AGE_RE)}) THEN TRY_CAST(regexp_extract({s}, {lit(AGE_RE)}, 1) AS BIGINT) END)"


def age_high(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, {lit(AGE_RE)}) THEN TRY_CAST(regexp_extract({s}, {lit(AGE_RE)}, 2) AS BIGINT) END)"


def recode(x: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {x} = {lit(k)} THEN {lit(v) if isinstance(v, str) else v}"
                     for k, v in mapping.items())
    return f"(CASE {whens} END)"


def null_if_stripped(x: str, placeholders: tuple[str, ...]) -> str:
    s = strip(x)
    return f"(CASE WHEN {s} IN ({', '.join(lit(p) for p in placeholders)}) THEN NULL ELSE {s} END)"


def diag_clean(x: str) -> str:
    return f"upper({null_if_stripped(x, ('?', ''))})"


def diag_group(code: str) -> str:
    n = f"TRY_CAST(regexp_extract({code}, '^([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE)"
    ranges = " ".join(f"WHEN {n} BETWEEN {lo} AND {hi} THEN {lit(lab)}" for lab, lo, hi in DIAG_RANGES)
    return (f"(CASE WHEN {code} IS NULL THEN NULL WHEN starts_with({code}, {lit(DIABETES_PREFIX)}) "
            f"THEN 'diabetes' {ranges} ELSE 'other' END)")


def outcome(x: str = "readmitted") -> str:
    return f"upper({strip(x)})"


def is_any(x: str = "readmitted") -> str:
    return f"(NOT ({outcome(x)} IS NOT DISTINCT FROM 'NO'))"


def is_30d(x: str = "readmitted") -> str:
    return f"({outcome(x)} IS NOT DISTINCT FROM '<30')"


def rate(pred: str) -> str:
    return f"avg(CASE WHEN {pred} THEN 1.0 ELSE 0.0 END)"


def count_if(pred: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT)"


LOOKUP_TOKENS = ", ".join(lit(t) for t in NULL_TOKENS if t != "?")

# Stacked lookup files parsed in SQL: separators, block numbers, per-block
# header, then id and description split at the first comma (a quoted
# description loses its quotes and keeps inner commas).
LOOKUPS = (
    "lk_lines AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text "
    "FROM mapping_lines), "
    f"lk_flag AS (SELECT *, {strip('text')} IN ('', ',') AS sep FROM lk_lines), "
    "lk_start AS (SELECT *, (NOT sep AND coalesce(lag(sep) OVER (PARTITION BY file_name "
    "ORDER BY line_no), TRUE)) AS st FROM lk_flag), "
    "lk_block AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY file_name "
    "ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block FROM lk_start), "
    "lk_rank AS (SELECT *, row_number() OVER (PARTITION BY file_name, block ORDER BY line_no) AS pos, "
    "first_value(text) OVER (PARTITION BY file_name, block ORDER BY line_no) AS header "
    "FROM lk_block WHERE NOT sep), "
    "lk_fields AS (SELECT file_name, CAST(block AS INTEGER) AS block, split_part(header, ',', 1) "
    "AS key_name, regexp_extract(text, '^([^,]*)', 1) AS raw_id, CASE WHEN position(',' IN text) > 0 "
    "THEN substr(text, position(',' IN text) + 1) END AS raw_desc, line_no FROM lk_rank WHERE pos > 1), "
    "lk_unq AS (SELECT *, CASE WHEN raw_desc LIKE '\"%\"' AND length(raw_desc) >= 2 THEN "
    "replace(substr(raw_desc, 2, length(raw_desc) - 2), '\"\"', '\"') ELSE raw_desc END AS d "
    "FROM lk_fields), "
    f"lookups AS (SELECT file_name, block, key_name, CASE WHEN raw_id IN ({LOOKUP_TOKENS}) THEN NULL "
    f"ELSE raw_id END AS id, CASE WHEN d IN ({LOOKUP_TOKENS}) THEN NULL ELSE d END AS description, "
    "line_no FROM lk_unq)")


def lookup_of(key: str, file_name: str = "ids_mapping.csv") -> str:
    return (f"(SELECT id, description FROM lookups WHERE file_name = {lit(file_name)} "
            f"AND key_name = {lit(key)})")
