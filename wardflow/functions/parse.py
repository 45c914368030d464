"""Parsing expressions: numbers, age brackets, diagnosis groups, outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.text import _col, strip

# A decimal number as text: sign, ASCII digits with an optional point (or a
# point then digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space allowed inside an age bracket, around each bound.
_W = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]*"
# An age bracket "[low-high)": ASCII digits, optional "+" before each bound.
AGE_PATTERN = r"^\[" + _W + r"\+?([0-9]+)" + _W + "-" + _W + r"\+?([0-9]+)" + _W + r"\)\z"

# Leading number of a diagnosis code: digits with an optional point and digits.
LEADING_NUMBER_PATTERN = r"^([0-9]+(\.[0-9]+)?)"

# ICD-9 chapters used for the primary diagnosis group: (label, low, high),
# closed ranges tested in order after the diabetes prefix rule.
DIAG_RANGES: tuple[tuple[str, int, int], ...] = (
    ("circulatory", 390, 459),
    ("respiratory", 460, 519),
    ("digestive", 520, 579),
)
DIABETES_PREFIX = "250"


def is_decimal_text(c: str | Column) -> Column:
    """True when the stripped text is a decimal number; NULL for NULL input."""
    return strip(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: str | Column) -> Column:
    """The decimal number written in the text, as a double; NULL when not numeric."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def plain_integer(c: str | Column) -> Column:
    """The text as a bigint when it is written in digits alone, else NULL: cheap, and enough for most counts.

    The cast also trims control characters, so it is used only on text that starts and ends with a digit.
    """
    c = _col(c)
    return F.when(F.ascii(c).between(48, 57) & F.substring(c, -1, 1).between("0", "9"), c.try_cast("bigint"))


def whole_number(c: str | Column) -> Column:
    """The text as a bigint when it is a decimal number with a whole value, else NULL.

    3, ' 3 ', 3.0, +3 and 1e1 convert; 2.5, abc, 3d, inf and empty do not.
    Plain integers take the cheap integer cast; only the rest go through the
    pattern check and the exact decimal value.  The cast also trims control
    characters, so it is used only on text that starts with a sign or digit
    and ends with a digit, where it cannot trim anything.
    """
    s = strip(c)
    plain = F.ascii(s).between(43, 57) & F.substring(s, -1, 1).between("0", "9")
    d = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("decimal(38,18)"))
    # Whole if the digits end in as many zeros as stand behind the point once the exponent is applied.
    parts = F.split(F.lower(s), "e")
    digits = F.regexp_replace(parts[0], "[^0-9]", "")
    behind = F.length(F.regexp_extract(parts[0], r"\.([0-9]*)", 1)) - F.coalesce(F.get(parts, F.lit(1)).try_cast("int"), F.lit(0))
    significant = F.length(F.regexp_replace(digits, "0+\\z", ""))
    whole = (significant == 0) | (F.length(digits) - significant >= behind)
    return F.coalesce(F.when(plain, s.try_cast("bigint")), F.when(s.rlike(DECIMAL_PATTERN) & (significant == 0), F.lit(0)),
                      F.when(whole, d.try_cast("bigint")))


def age_bounds(c: str | Column) -> tuple[Column, Column]:
    """(low, high) of an age bracket such as "[60-70)"; both NULL when it does not parse."""
    s = strip(c)
    ok = s.rlike(AGE_PATTERN)
    low = F.when(ok, F.regexp_extract(s, AGE_PATTERN, 1).try_cast("bigint"))
    high = F.when(ok, F.regexp_extract(s, AGE_PATTERN, 2).try_cast("bigint"))
    both = low.isNotNull() & high.isNotNull()
    return F.when(both, low), F.when(both, high)


def diag_group(code: str | Column) -> Column:
    """Primary diagnosis group of a cleaned ICD-9 code (first matching rule wins)."""
    code = _col(code)
    num = F.regexp_extract(code, LEADING_NUMBER_PATTERN, 1).try_cast("double")
    expr = F.when(code.isNull(), F.lit(None).cast("string")).when(
        code.startswith(DIABETES_PREFIX), F.lit("diabetes"))
    for label, lo, hi in DIAG_RANGES:
        expr = expr.when(num.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit("other"))


def outcome_text(c: str | Column) -> Column:
    """The readmission outcome stripped and upper-cased."""
    return F.upper(strip(c))


def readmitted_any(c: str | Column) -> Column:
    """True unless the outcome reads NO; a NULL or unknown outcome counts as readmitted."""
    return ~outcome_text(c).eqNullSafe(F.lit("NO"))


def readmitted_30d(c: str | Column) -> Column:
    """True when the outcome reads <30; NULL gives false."""
    return outcome_text(c).eqNullSafe(F.lit("<30"))
