"""Stacked lookup files and lookup joins on small inputs built here."""
from wardflow.operators import enrich
from wardflow.operators.cleaning import null_token_scrub


def _lines(spark, name, ls):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(ls)],
                                 "file_name string, line_no bigint, line string")


STACKED = ["admission_type_id,description\r", "1, Lead\r", "2,NULL\r", '3,"a, b"\r', "4,?\r",
           ",\r", "\r", "discharge_disposition_id,description\r", "1,Home\r", "1,Home again\r",
           "   \r", "admission_source_id,description\r", "7,", "8,Walk in"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_sides_are_broadcast_by_their_size(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(50).withColumnRenamed("id", "k").distinct()
    found = enrich.join_stored(big, side, ["k"], how="inner")
    assert found.count() == 50 and "BroadcastHashJoin" in _plan(found)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = enrich.join_stored(big, side, ["k"], how="inner")
        assert found.count() == 50 and "BroadcastHashJoin" not in _plan(found)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
