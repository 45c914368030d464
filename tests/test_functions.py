"""Edge cases of the column expressions, on small rows built here."""

from pyspark.sql import functions as F

from wardflow.functions.parse import age_bounds, decimal_value, diag_group, whole_number
from wardflow.functions.text import NULL_TOKENS, null_if_token, strip


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_null_tokens_exact(spark):
    got = _one(spark, ["?", "None", "NULL", "", " ?", "none", "#N/A N/A", "ok"], null_if_token)
    assert got == [None, None, None, None, " ?", "none", None, "ok"]
    assert len(NULL_TOKENS) == 20


def test_strip_unicode_white_space(spark):
    got = _one(spark, ["  v57 ", "\t", "\x1c?\x1f", None], strip)
    assert got == ["v57", "", "?", None]


def test_whole_number(spark):
    got = _one(spark, ["3", " 3 ", "3.0", "+3", "1e1", "-1", "abc", "3d", "2.5", "inf", "", "NaN",
                       None, "12.0", ".5e1", "5\x00", "\x005", "007", "99999999999999999999",
                       "1e-30", "3.0000000000000000001", "0.000e-5", "300e-2", "305e-2", "0e99"],
               whole_number)
    assert got == [3, 3, 3, 3, 10, -1, None, None, None, None, None, None, None, 12, 5,
                   None, None, 7, None, None, None, 0, 3, None, 0]


def test_decimal_value_for_stay(spark):
    got = _one(spark, ["0", "1", "14", "15", "2.5", "abc", None, "inf", "3d"], decimal_value)
    assert got == [0.0, 1.0, 14.0, 15.0, 2.5, None, None, None, None]


def test_age_bounds(spark):
    vals = ["[60-70)", " [ 5 - 10 ) ", "[70-60)", "[+5-+10)", "[-5-10)", "[60-70]", "60-70",
            "[a-b)", "[1.5-2)", None, " [0-10) "]
    lows = _one(spark, vals, lambda c: age_bounds(c)[0])
    highs = _one(spark, vals, lambda c: age_bounds(c)[1])
    assert lows == [60, 5, 70, 5, None, None, None, None, None, None, 0]
    assert highs == [70, 10, 60, 10, None, None, None, None, None, None, 10]


def test_diag_group(spark):
    vals = ["250.83", "2500", "390", "459", "428X", "460", "519", "520", "579",
            "389.9", "459.5", "580", "V57", "E909", None]
    got = _one(spark, vals, diag_group)
    assert got == ["diabetes", "diabetes", "circulatory", "circulatory", "circulatory",
                   "respiratory", "respiratory", "digestive", "digestive",
                   "other", "other", "other", "other", "other", None]
