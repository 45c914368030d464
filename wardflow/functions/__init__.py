"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from wardflow.functions.text import NULL_TOKENS, WHITESPACE, null_if_token, recode, strip
from wardflow.functions.parse import (
    age_bounds, diag_group, is_decimal_text, readmitted_30d, readmitted_any, whole_number,
)

__all__ = [
    "NULL_TOKENS", "WHITESPACE", "null_if_token", "recode", "strip",
    "age_bounds", "diag_group", "is_decimal_text", "readmitted_30d", "readmitted_any",
    "whole_number",
]
