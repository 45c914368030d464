"""Text cleaning expressions: placeholder tokens, stripping, recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values read as missing: the extract's own "?" plus the tokens a
# pandas CSV reader treats as NA by default.  Matching is exact.
NULL_TOKENS: tuple[str, ...] = (
    "?", "", "NA", "N/A", "n/a", "NaN", "-NaN", "nan", "-nan", "null", "NULL",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Every character Python's str.strip() removes: Unicode white space plus the
# separators U+001C..U+001F.  Derived from the rule, not listed by hand.
WHITESPACE: str = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value.

    In this form 50 of them still make a method that the JVM compiles; with a negated condition they don't.
    """
    c = _col(c)
    return F.when(c.isin(*tokens), None).otherwise(c)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (as str.strip does)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def recode(c: str | Column, mapping: Mapping[str, object]) -> Column:
    """Map values through a literal dict; unlisted values and NULL give NULL.

    A CASE chain, not a map literal: it compiles to plain comparisons and
    builds no map per row.
    """
    c = _col(c)
    items = list(mapping.items())
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for k, v in items[1:]:
        expr = expr.when(c == F.lit(k), F.lit(v))
    return expr


def null_if_blank_or(c: str | Column, tokens: tuple[str, ...]) -> Column:
    """Strip, then NULL when the stripped value is one of ``tokens``."""
    s = strip(c)
    return F.when(~s.isin(*tokens), s)
